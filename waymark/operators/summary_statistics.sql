-- uses: filter_delivery
-- All reports of one delivery (or all deliveries) as one long table.
SELECT * FROM (
    SELECT coalesce(nullif($delivery_id, ''), 'All deliveries') AS delivery_id, 'overview' AS report,
           CAST(NULL AS VARCHAR) AS label, count(*) AS count, CAST(NULL AS DOUBLE) AS percentage,
           CAST(count(*) AS DOUBLE) / nullif(count(DISTINCT Connect_ID), 0) AS average
    FROM filter_delivery
    UNION ALL
    SELECT coalesce(nullif($delivery_id, ''), 'All deliveries'), 'participants', NULL, count(DISTINCT Connect_ID),
           NULL, NULL
    FROM filter_delivery
    UNION ALL
    SELECT coalesce(nullif($delivery_id, ''), 'All deliveries'), 'nickname', address_nickname, count(*),
           count(*) * 100.0 / (SELECT count(*) FROM filter_delivery), NULL
    FROM filter_delivery GROUP BY address_nickname
    UNION ALL
    SELECT coalesce(nullif($delivery_id, ''), 'All deliveries'), 'source', address_source, count(*),
           count(*) * 100.0 / (SELECT count(*) FROM filter_delivery), NULL
    FROM filter_delivery GROUP BY address_source
    UNION ALL
    SELECT coalesce(nullif($delivery_id, ''), 'All deliveries'), 'distribution', CAST(n AS VARCHAR), count(*),
           count(*) * 100.0 / sum(count(*)) OVER (), NULL
    FROM (SELECT Connect_ID, count(*) AS n FROM filter_delivery GROUP BY Connect_ID) GROUP BY n
    UNION ALL
    SELECT coalesce(nullif($delivery_id, ''), 'All deliveries'), 'completeness', label, count,
           count * 100.0 / (SELECT count(*) FROM filter_delivery), NULL
    FROM (WITH r AS (SELECT * FROM filter_delivery)
    SELECT 'street_num' AS label, count(street_num) AS count FROM r
    UNION ALL SELECT 'street_name' AS label, count(street_name) AS count FROM r
    UNION ALL SELECT 'apartment_num' AS label, count(apartment_num) AS count FROM r
    UNION ALL SELECT 'city' AS label, count(city) AS count FROM r
    UNION ALL SELECT 'state' AS label, count(state) AS count FROM r
    UNION ALL SELECT 'zip_code' AS label, count(zip_code) AS count FROM r
    UNION ALL SELECT 'country' AS label, count(country) AS count FROM r
    UNION ALL SELECT 'cross_street_1' AS label, count(cross_street_1) AS count FROM r
    UNION ALL SELECT 'cross_street_2' AS label, count(cross_street_2) AS count FROM r
    UNION ALL SELECT 'address_line_1' AS label, count(address_line_1) AS count FROM r
    UNION ALL SELECT 'address_line_2' AS label, count(address_line_2) AS count FROM r)
    WHERE (SELECT count(*) FROM filter_delivery) > 0
)
