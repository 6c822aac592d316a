-- uses: new_addresses
-- Streamed to the end, the new addresses, without the per-batch delivery time.
SELECT Connect_ID, ts_user_profile_updated, address_src_question_cid, address_nickname, address_source,
       historical_order, address_line_1, address_line_2, street_num, street_name, apartment_num, city, state, zip_code, country, cross_street_1, cross_street_2, address_hash
FROM new_addresses
