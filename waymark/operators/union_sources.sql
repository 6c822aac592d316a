-- uses: questionnaire_addresses, profile_addresses
-- Questionnaire and profile address rows together, raw.
SELECT * FROM questionnaire_addresses UNION ALL SELECT * FROM profile_addresses
