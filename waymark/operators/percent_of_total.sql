-- Each delivery's share of all metadata rows.
SELECT delivery_id, count(*) AS count, count(*) * 100.0 / sum(count(*)) OVER () AS percentage
FROM address_delivery_metadata
GROUP BY delivery_id
