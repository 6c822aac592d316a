-- uses: standardize_addresses
-- Cleaned rows that still hold at least one address field.
SELECT * FROM standardize_addresses WHERE coalesce(address_line_1, address_line_2, street_num, street_name, apartment_num, city, state, zip_code, country, cross_street_1, cross_street_2) IS NOT NULL
