-- uses: new_addresses
-- How many rows the next run would deliver.
SELECT count(*) AS new_addresses FROM new_addresses
