-- The current delivery with its timestamps as zone-free UTC wall-clock values.
SELECT Connect_ID, timezone('UTC', ts_user_profile_updated) AS ts_user_profile_updated,
       timezone('UTC', ts_address_delivered) AS ts_address_delivered, address_src_question_cid, address_nickname,
       address_source, historical_order, address_line_1, address_line_2, street_num, street_name, apartment_num, city, state, zip_code, country, cross_street_1, cross_street_2, address_hash, delivery_id,
       timezone('UTC', delivery_date) AS delivery_date
FROM address_delivery_current
