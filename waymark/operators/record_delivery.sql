-- Rows appended when the ledgers are brought up to date with the current delivery: per
-- ledger, the current rows its rows of the same delivery id lack, counted as a multiset,
-- each shown with its current row's 21 columns.
    SELECT 'history' AS ledger, c.Connect_ID, c.ts_user_profile_updated, c.ts_address_delivered, c.address_src_question_cid, c.address_nickname, c.address_source, c.historical_order, c.address_line_1, c.address_line_2, c.street_num, c.street_name, c.apartment_num, c.city, c.state, c.zip_code, c.country, c.cross_street_1, c.cross_street_2, c.address_hash, c.delivery_id, c.delivery_date
    FROM (
        SELECT *, row_number() OVER (PARTITION BY delivery_id, delivery_date, Connect_ID, ts_user_profile_updated, address_src_question_cid, address_nickname, address_source, ts_address_delivered, historical_order, address_line_1, address_line_2, street_num, street_name, apartment_num, city, state, zip_code, country, cross_street_1, cross_street_2 ORDER BY address_hash NULLS FIRST) AS n,
               count(*) OVER (PARTITION BY delivery_id, delivery_date, Connect_ID, ts_user_profile_updated, address_src_question_cid, address_nickname, address_source, ts_address_delivered, historical_order, address_line_1, address_line_2, street_num, street_name, apartment_num, city, state, zip_code, country, cross_street_1, cross_street_2) AS k
        FROM address_delivery_current
    ) c
    JOIN (
        SELECT delivery_id, delivery_date, Connect_ID, ts_user_profile_updated, address_src_question_cid, address_nickname, address_source, ts_address_delivered, historical_order, address_line_1, address_line_2, street_num, street_name, apartment_num, city, state, zip_code, country, cross_street_1, cross_street_2, count(*) AS copies FROM (
            SELECT delivery_id, delivery_date, Connect_ID, ts_user_profile_updated, address_src_question_cid, address_nickname, address_source, ts_address_delivered, historical_order, address_line_1, address_line_2, street_num, street_name, apartment_num, city, state, zip_code, country, cross_street_1, cross_street_2 FROM address_delivery_current
            EXCEPT ALL
            SELECT delivery_id, delivery_date, Connect_ID, ts_user_profile_updated, address_src_question_cid, address_nickname, address_source, ts_address_delivered, historical_order, address_line_1, address_line_2, street_num, street_name, apartment_num, city, state, zip_code, country, cross_street_1, cross_street_2 FROM address_deliveries
            WHERE delivery_id IN (SELECT delivery_id FROM address_delivery_current)
        ) GROUP BY ALL
    ) a ON c.delivery_id IS NOT DISTINCT FROM a.delivery_id AND c.delivery_date IS NOT DISTINCT FROM a.delivery_date AND c.Connect_ID IS NOT DISTINCT FROM a.Connect_ID AND c.ts_user_profile_updated IS NOT DISTINCT FROM a.ts_user_profile_updated AND c.address_src_question_cid IS NOT DISTINCT FROM a.address_src_question_cid AND c.address_nickname IS NOT DISTINCT FROM a.address_nickname AND c.address_source IS NOT DISTINCT FROM a.address_source AND c.ts_address_delivered IS NOT DISTINCT FROM a.ts_address_delivered AND c.historical_order IS NOT DISTINCT FROM a.historical_order AND c.address_line_1 IS NOT DISTINCT FROM a.address_line_1 AND c.address_line_2 IS NOT DISTINCT FROM a.address_line_2 AND c.street_num IS NOT DISTINCT FROM a.street_num AND c.street_name IS NOT DISTINCT FROM a.street_name AND c.apartment_num IS NOT DISTINCT FROM a.apartment_num AND c.city IS NOT DISTINCT FROM a.city AND c.state IS NOT DISTINCT FROM a.state AND c.zip_code IS NOT DISTINCT FROM a.zip_code AND c.country IS NOT DISTINCT FROM a.country AND c.cross_street_1 IS NOT DISTINCT FROM a.cross_street_1 AND c.cross_street_2 IS NOT DISTINCT FROM a.cross_street_2
    WHERE c.n > c.k - a.copies
UNION ALL
    SELECT 'metadata' AS ledger, c.Connect_ID, c.ts_user_profile_updated, c.ts_address_delivered, c.address_src_question_cid, c.address_nickname, c.address_source, c.historical_order, c.address_line_1, c.address_line_2, c.street_num, c.street_name, c.apartment_num, c.city, c.state, c.zip_code, c.country, c.cross_street_1, c.cross_street_2, c.address_hash, c.delivery_id, c.delivery_date
    FROM (
        SELECT *, row_number() OVER (PARTITION BY delivery_id, delivery_date, Connect_ID, address_src_question_cid, address_nickname, address_hash, ts_address_delivered, address_source, historical_order, ts_user_profile_updated ORDER BY address_line_1 NULLS FIRST, address_line_2 NULLS FIRST, street_num NULLS FIRST, street_name NULLS FIRST, apartment_num NULLS FIRST, city NULLS FIRST, state NULLS FIRST, zip_code NULLS FIRST, country NULLS FIRST, cross_street_1 NULLS FIRST, cross_street_2 NULLS FIRST) AS n,
               count(*) OVER (PARTITION BY delivery_id, delivery_date, Connect_ID, address_src_question_cid, address_nickname, address_hash, ts_address_delivered, address_source, historical_order, ts_user_profile_updated) AS k
        FROM address_delivery_current
    ) c
    JOIN (
        SELECT delivery_id, delivery_date, Connect_ID, address_src_question_cid, address_nickname, address_hash, ts_address_delivered, address_source, historical_order, ts_user_profile_updated, count(*) AS copies FROM (
            SELECT delivery_id, delivery_date, Connect_ID, address_src_question_cid, address_nickname, address_hash, ts_address_delivered, address_source, historical_order, ts_user_profile_updated FROM address_delivery_current
            EXCEPT ALL
            SELECT delivery_id, delivery_date, Connect_ID, address_src_question_cid, address_nickname, address_hash, ts_address_delivered, address_source, historical_order, ts_user_profile_updated FROM address_delivery_metadata
            WHERE delivery_id IN (SELECT delivery_id FROM address_delivery_current)
        ) GROUP BY ALL
    ) a ON c.delivery_id IS NOT DISTINCT FROM a.delivery_id AND c.delivery_date IS NOT DISTINCT FROM a.delivery_date AND c.Connect_ID IS NOT DISTINCT FROM a.Connect_ID AND c.address_src_question_cid IS NOT DISTINCT FROM a.address_src_question_cid AND c.address_nickname IS NOT DISTINCT FROM a.address_nickname AND c.address_hash IS NOT DISTINCT FROM a.address_hash AND c.ts_address_delivered IS NOT DISTINCT FROM a.ts_address_delivered AND c.address_source IS NOT DISTINCT FROM a.address_source AND c.historical_order IS NOT DISTINCT FROM a.historical_order AND c.ts_user_profile_updated IS NOT DISTINCT FROM a.ts_user_profile_updated
    WHERE c.n > c.k - a.copies
