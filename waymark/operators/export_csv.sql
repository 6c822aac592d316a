-- Every history row of one delivery in the current delivery's columns, fingerprint recomputed.
SELECT Connect_ID, ts_user_profile_updated, ts_address_delivered, address_src_question_cid, address_nickname,
       address_source, historical_order, address_line_1, address_line_2, street_num, street_name, apartment_num, city, state, zip_code, country, cross_street_1, cross_street_2, md5(concat_ws('', Connect_ID, address_src_question_cid, address_nickname, address_source, address_line_1, address_line_2, street_num, street_name, apartment_num, city, state, zip_code, country, cross_street_1, cross_street_2)) AS address_hash, delivery_id, delivery_date
FROM address_deliveries
WHERE delivery_id = $delivery_id
