-- uses: filter_delivery
-- People per number of rows, with the share of people.
SELECT address_count, count(*) AS participant_count, count(*) * 100.0 / sum(count(*)) OVER () AS percentage
FROM (SELECT Connect_ID, count(*) AS address_count FROM filter_delivery GROUP BY Connect_ID)
GROUP BY address_count
ORDER BY address_count
