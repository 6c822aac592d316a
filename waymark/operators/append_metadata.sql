-- Current rows the metadata ledger lacks under their delivery id, counted as a multiset.
SELECT delivery_id, delivery_date, Connect_ID, address_src_question_cid, address_nickname, address_hash, ts_address_delivered, address_source, historical_order, ts_user_profile_updated FROM address_delivery_current
EXCEPT ALL
SELECT delivery_id, delivery_date, Connect_ID, address_src_question_cid, address_nickname, address_hash, ts_address_delivered, address_source, historical_order, ts_user_profile_updated FROM address_delivery_metadata
WHERE delivery_id IN (SELECT delivery_id FROM address_delivery_current)
