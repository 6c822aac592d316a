-- One delivery for review: zone-free UTC timestamps, ordered by person, nickname, position.
SELECT Connect_ID, timezone('UTC', ts_user_profile_updated) AS ts_user_profile_updated,
       timezone('UTC', ts_address_delivered) AS ts_address_delivered, address_src_question_cid, address_nickname,
       address_source, historical_order, address_line_1, address_line_2, street_num, street_name, apartment_num, city, state, zip_code, country, cross_street_1, cross_street_2, md5(concat_ws('', Connect_ID, address_src_question_cid, address_nickname, address_source, address_line_1, address_line_2, street_num, street_name, apartment_num, city, state, zip_code, country, cross_street_1, cross_street_2)) AS address_hash, delivery_id,
       timezone('UTC', delivery_date) AS delivery_date
FROM address_deliveries
WHERE delivery_id = $delivery_id
ORDER BY Connect_ID ASC NULLS LAST, address_nickname ASC NULLS LAST, historical_order ASC NULLS LAST
