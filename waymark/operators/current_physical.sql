-- uses: profile_addresses
-- The current physical addresses among the profile rows.
SELECT * FROM profile_addresses WHERE address_nickname = 'user_profile_physical_address' AND historical_order = 0
