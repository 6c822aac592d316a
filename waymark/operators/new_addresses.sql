-- uses: address_view
-- View rows whose fingerprint is in no metadata row, stamped with the run's id and time.
SELECT v.*, $run_delivery_id AS delivery_id, $as_of AS delivery_date
FROM address_view v
WHERE v.address_hash NOT IN (SELECT address_hash FROM address_delivery_metadata WHERE address_hash IS NOT NULL)
