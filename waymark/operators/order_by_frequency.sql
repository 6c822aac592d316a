-- Nicknames over all deliveries, most frequent first.
SELECT address_nickname, count(*) AS count FROM address_deliveries GROUP BY address_nickname ORDER BY count DESC
