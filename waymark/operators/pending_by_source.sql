-- uses: new_addresses
-- What the next run would deliver, per source and nickname, with shares of all new rows.
SELECT address_source, address_nickname, count(*) AS count,
       count(*) * 100.0 / sum(count(*)) OVER () AS percentage
FROM new_addresses
GROUP BY address_source, address_nickname
