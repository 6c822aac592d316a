-- The rows exported when a stopped run is finished: the history rows of the current
-- delivery's ids once the missing current rows are added, fingerprint recomputed.
WITH
    missing AS (
        SELECT delivery_id, delivery_date, Connect_ID, ts_user_profile_updated, address_src_question_cid, address_nickname, address_source, ts_address_delivered, historical_order, address_line_1, address_line_2, street_num, street_name, apartment_num, city, state, zip_code, country, cross_street_1, cross_street_2 FROM address_delivery_current
        EXCEPT ALL
        SELECT delivery_id, delivery_date, Connect_ID, ts_user_profile_updated, address_src_question_cid, address_nickname, address_source, ts_address_delivered, historical_order, address_line_1, address_line_2, street_num, street_name, apartment_num, city, state, zip_code, country, cross_street_1, cross_street_2 FROM address_deliveries
        WHERE delivery_id IN (SELECT delivery_id FROM address_delivery_current)
    ),
    complete AS (
        SELECT delivery_id, delivery_date, Connect_ID, ts_user_profile_updated, address_src_question_cid, address_nickname, address_source, ts_address_delivered, historical_order, address_line_1, address_line_2, street_num, street_name, apartment_num, city, state, zip_code, country, cross_street_1, cross_street_2 FROM address_deliveries
        WHERE delivery_id IN (SELECT delivery_id FROM address_delivery_current)
        UNION ALL SELECT * FROM missing
    )
SELECT Connect_ID, ts_user_profile_updated, ts_address_delivered, address_src_question_cid, address_nickname,
       address_source, historical_order, address_line_1, address_line_2, street_num, street_name, apartment_num, city, state, zip_code, country, cross_street_1, cross_street_2, md5(concat_ws('', Connect_ID, address_src_question_cid, address_nickname, address_source, address_line_1, address_line_2, street_num, street_name, apartment_num, city, state, zip_code, country, cross_street_1, cross_street_2)) AS address_hash, delivery_id, delivery_date
FROM complete
