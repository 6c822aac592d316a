-- Current rows the history ledger lacks under their delivery id, counted as a multiset.
SELECT delivery_id, delivery_date, Connect_ID, ts_user_profile_updated, address_src_question_cid, address_nickname, address_source, ts_address_delivered, historical_order, address_line_1, address_line_2, street_num, street_name, apartment_num, city, state, zip_code, country, cross_street_1, cross_street_2 FROM address_delivery_current
EXCEPT ALL
SELECT delivery_id, delivery_date, Connect_ID, ts_user_profile_updated, address_src_question_cid, address_nickname, address_source, ts_address_delivered, historical_order, address_line_1, address_line_2, street_num, street_name, apartment_num, city, state, zip_code, country, cross_street_1, cross_street_2 FROM address_deliveries
WHERE delivery_id IN (SELECT delivery_id FROM address_delivery_current)
