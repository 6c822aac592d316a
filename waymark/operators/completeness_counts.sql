-- uses: filter_delivery
-- Rows and filled values of each address field, in one row.
SELECT count(*) AS total_addresses,
       count(address_line_1) AS address_line_1_count, count(address_line_2) AS address_line_2_count,
       count(street_num) AS street_num_count, count(street_name) AS street_name_count,
       count(apartment_num) AS apartment_num_count, count(city) AS city_count, count(state) AS state_count,
       count(zip_code) AS zip_code_count, count(country) AS country_count,
       count(cross_street_1) AS cross_street_1_count, count(cross_street_2) AS cross_street_2_count
FROM filter_delivery
