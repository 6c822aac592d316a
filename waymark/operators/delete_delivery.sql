-- The metadata ledger after rolling back one delivery.
SELECT * FROM address_delivery_metadata WHERE delivery_id <> $delivery_id
