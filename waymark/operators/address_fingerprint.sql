-- The fingerprint of every history row, recomputed from its hash inputs.
SELECT delivery_id, Connect_ID, address_nickname, historical_order,
       md5(concat_ws('', Connect_ID, address_src_question_cid, address_nickname, address_source,
                     address_line_1, address_line_2, street_num, street_name, apartment_num, city, state,
                     zip_code, country, cross_street_1, cross_street_2)) AS address_hash
FROM address_deliveries
