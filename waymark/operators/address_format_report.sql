-- Per delivery, how delivered zip codes and states are written, with shares of the delivery's rows.
SELECT delivery_id, field, format, count(*) AS count,
       count(*) * 100.0 / sum(count(*)) OVER (PARTITION BY delivery_id, field) AS percentage
FROM (
    SELECT delivery_id, 'zip_code' AS field,
           CASE WHEN zip_code IS NULL THEN 'missing'
                WHEN regexp_full_match(zip_code, '[0-9]{5}') THEN 'five_digit'
                WHEN regexp_full_match(zip_code, '[0-9]{5}-[0-9]{4}') THEN 'zip_plus_four'
                WHEN regexp_full_match(zip_code, '[0-9]{4}') THEN 'four_digit'
                ELSE 'other' END AS format
    FROM address_deliveries
    UNION ALL
    SELECT delivery_id, 'state',
           CASE WHEN state IS NULL THEN 'missing'
                WHEN regexp_full_match(state, '[A-Z]{2}') THEN 'two_letter_upper'
                WHEN regexp_full_match(state, '[a-zA-Z]{2}') THEN 'two_letter_lower'
                ELSE 'other' END
    FROM address_deliveries
)
GROUP BY delivery_id, field, format
