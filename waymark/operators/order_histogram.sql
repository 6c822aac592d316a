-- People per number of rows over all deliveries, ascending.
SELECT address_count, count(*) AS participant_count, count(*) * 100.0 / sum(count(*)) OVER () AS percentage
FROM (SELECT Connect_ID, count(*) AS address_count FROM address_deliveries GROUP BY Connect_ID)
GROUP BY address_count
ORDER BY address_count
