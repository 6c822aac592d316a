-- uses: new_addresses
-- A full run delivers the new addresses.
SELECT * FROM new_addresses
