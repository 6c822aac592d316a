-- Rows, people, rows per person and recorded run times of every delivery.
SELECT delivery_id, count(*) AS total_addresses, count(DISTINCT Connect_ID) AS total_participants,
       CAST(count(*) AS DOUBLE) / nullif(count(DISTINCT Connect_ID), 0) AS avg_addresses_per_participant,
       min(delivery_date) AS first_run, max(delivery_date) AS last_run, count(DISTINCT delivery_date) AS runs
FROM address_deliveries
GROUP BY delivery_id
