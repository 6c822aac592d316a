-- uses: new_addresses
-- The current delivery after a run: the new addresses.
SELECT * FROM new_addresses
