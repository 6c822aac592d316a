-- uses: address_view
-- View rows whose fingerprint appears in no metadata row.
SELECT v.*
FROM address_view v
WHERE NOT EXISTS (SELECT 1 FROM address_delivery_metadata m WHERE m.address_hash = v.address_hash)
