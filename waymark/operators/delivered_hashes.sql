-- Every fingerprint delivered so far, once each.
SELECT DISTINCT address_hash FROM address_delivery_metadata
