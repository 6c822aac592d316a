-- uses: completeness_counts
-- One row per address field with its filled count and share of rows; none without rows.
SELECT field, count, count * 100.0 / total_addresses AS percentage
FROM (
    SELECT 1 AS o, 'street_num' AS field, street_num_count AS count, total_addresses FROM completeness_counts
    UNION ALL SELECT 2, 'street_name', street_name_count, total_addresses FROM completeness_counts
    UNION ALL SELECT 3, 'apartment_num', apartment_num_count, total_addresses FROM completeness_counts
    UNION ALL SELECT 4, 'city', city_count, total_addresses FROM completeness_counts
    UNION ALL SELECT 5, 'state', state_count, total_addresses FROM completeness_counts
    UNION ALL SELECT 6, 'zip_code', zip_code_count, total_addresses FROM completeness_counts
    UNION ALL SELECT 7, 'country', country_count, total_addresses FROM completeness_counts
    UNION ALL SELECT 8, 'cross_street_1', cross_street_1_count, total_addresses FROM completeness_counts
    UNION ALL SELECT 9, 'cross_street_2', cross_street_2_count, total_addresses FROM completeness_counts
    UNION ALL SELECT 10, 'address_line_1', address_line_1_count, total_addresses FROM completeness_counts
    UNION ALL SELECT 11, 'address_line_2', address_line_2_count, total_addresses FROM completeness_counts
)
WHERE total_addresses > 0
ORDER BY o
