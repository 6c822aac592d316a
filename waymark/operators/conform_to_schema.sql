-- The current delivery in the history ledger's columns and types.
SELECT delivery_id, delivery_date, Connect_ID, ts_user_profile_updated, address_src_question_cid, address_nickname, address_source, ts_address_delivered, historical_order, address_line_1, address_line_2, street_num, street_name, apartment_num, city, state, zip_code, country, cross_street_1, cross_street_2
FROM address_delivery_current
