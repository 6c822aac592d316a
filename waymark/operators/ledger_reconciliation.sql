-- uses: address_fingerprint
-- Per delivery, rows in one ledger without a partner in the other, matched by fingerprint.
SELECT delivery_id, sum(m) AS metadata_rows, sum(h) AS history_rows,
       sum(greatest(m - h, 0)) AS metadata_only, sum(greatest(h - m, 0)) AS history_only
FROM (
    SELECT coalesce(a.delivery_id, b.delivery_id) AS delivery_id, coalesce(a.m, 0) AS m, coalesce(b.h, 0) AS h
    FROM (SELECT delivery_id, address_hash, count(*) AS m FROM address_delivery_metadata GROUP BY ALL) a
    FULL OUTER JOIN (SELECT delivery_id, address_hash, count(*) AS h FROM address_fingerprint GROUP BY ALL) b
      ON a.delivery_id = b.delivery_id AND a.address_hash = b.address_hash
)
GROUP BY delivery_id
