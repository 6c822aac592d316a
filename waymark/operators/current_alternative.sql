-- uses: profile_addresses
-- The current alternative addresses among the profile rows.
SELECT * FROM profile_addresses WHERE address_nickname = 'user_profile_alternative_address' AND historical_order = 0
