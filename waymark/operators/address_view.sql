-- uses: drop_empty_addresses
-- The address view: cleaned, non-empty address rows with their fingerprint.
SELECT *,
       md5(concat_ws('', Connect_ID, address_src_question_cid, address_nickname, address_source,
                     address_line_1, address_line_2, street_num, street_name, apartment_num, city, state, zip_code, country, cross_street_1, cross_street_2)) AS address_hash
FROM drop_empty_addresses
