-- Metadata rows recorded more than once, with their copies.
SELECT delivery_id, delivery_date, Connect_ID, address_src_question_cid, address_nickname, address_hash,
       ts_address_delivered, address_source, historical_order, ts_user_profile_updated, count(*) AS copies
FROM address_delivery_metadata
GROUP BY ALL
HAVING count(*) >= 2
