-- uses: filter_delivery
-- Rows and share per source, largest first.
SELECT address_source, count(*) AS count, count(*) * 100.0 / sum(count(*)) OVER () AS percentage
FROM filter_delivery
GROUP BY address_source
ORDER BY count DESC
