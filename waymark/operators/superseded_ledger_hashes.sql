-- uses: address_view
-- Delivered (person, nickname, fingerprint) triples the view no longer yields.
SELECT Connect_ID, address_nickname, address_hash, max(delivery_id) AS last_delivery_id
FROM address_delivery_metadata
WHERE address_hash NOT IN (SELECT address_hash FROM address_view)
GROUP BY Connect_ID, address_nickname, address_hash
