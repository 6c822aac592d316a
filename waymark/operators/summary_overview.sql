-- uses: filter_delivery
-- Rows, distinct people and rows per person of one delivery.
SELECT count(*) AS total_addresses, count(DISTINCT Connect_ID) AS total_participants,
       CAST(count(*) AS DOUBLE) / nullif(count(DISTINCT Connect_ID), 0) AS avg_addresses_per_participant
FROM filter_delivery
