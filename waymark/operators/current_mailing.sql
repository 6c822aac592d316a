-- uses: profile_addresses
-- The current mailing addresses among the profile rows.
SELECT * FROM profile_addresses WHERE address_nickname = 'user_profile_mailing_address' AND historical_order = 0
