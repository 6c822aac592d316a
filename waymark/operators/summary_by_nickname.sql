-- uses: filter_delivery
-- Rows and share per nickname, largest first.
SELECT address_nickname, count(*) AS count, count(*) * 100.0 / sum(count(*)) OVER () AS percentage
FROM filter_delivery
GROUP BY address_nickname
ORDER BY count DESC
