-- History rows of one delivery id (all rows when none is given).
SELECT * FROM address_deliveries
WHERE coalesce($delivery_id, '') = '' OR delivery_id = $delivery_id
