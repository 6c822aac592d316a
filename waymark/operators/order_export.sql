-- The current delivery ordered by person, nickname and history position, NULLs last.
SELECT Connect_ID, ts_user_profile_updated, ts_address_delivered, address_src_question_cid, address_nickname, address_source, historical_order, address_line_1, address_line_2, street_num, street_name, apartment_num, city, state, zip_code, country, cross_street_1, cross_street_2, address_hash, delivery_id, delivery_date
FROM address_delivery_current
ORDER BY Connect_ID ASC NULLS LAST, address_nickname ASC NULLS LAST, historical_order ASC NULLS LAST
