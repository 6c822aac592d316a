-- Per delivery, people delivered for the first time and people with an earlier delivery.
WITH
    pairs AS (SELECT DISTINCT Connect_ID, delivery_id FROM address_delivery_metadata),
    first AS (SELECT Connect_ID, min(delivery_id) AS first_id FROM pairs GROUP BY Connect_ID)
SELECT delivery_id, count(*) AS people, count(*) FILTER (WHERE delivery_id = first_id) AS first_time,
       count(*) FILTER (WHERE delivery_id <> first_id) AS returning
FROM pairs JOIN first USING (Connect_ID)
GROUP BY delivery_id
