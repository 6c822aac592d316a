-- Rows and distinct people per delivery and source of the history ledger.
SELECT delivery_id, address_source, count(*) AS rows, count(DISTINCT Connect_ID) AS participants
FROM address_deliveries
GROUP BY delivery_id, address_source
