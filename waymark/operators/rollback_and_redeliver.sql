-- uses: address_view
-- After rolling back one delivery, the view rows whose fingerprint no other delivery holds.
SELECT v.*, $run_delivery_id AS delivery_id, $as_of AS delivery_date
FROM address_view v
WHERE v.address_hash NOT IN (
    SELECT address_hash FROM address_delivery_metadata WHERE delivery_id <> $delivery_id AND address_hash IS NOT NULL
)
