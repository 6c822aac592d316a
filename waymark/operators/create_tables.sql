-- The columns of the three ledger tables, in stored order, with Spark SQL type names.
SELECT table_name, CAST(ordinal_position AS INTEGER) AS position, column_name,
       CASE data_type WHEN 'VARCHAR' THEN 'string' WHEN 'BIGINT' THEN 'bigint'
                      WHEN 'TIMESTAMP WITH TIME ZONE' THEN 'timestamp' ELSE lower(data_type) END AS data_type
FROM information_schema.columns
WHERE table_name IN ('address_delivery_metadata', 'address_deliveries', 'address_delivery_current')
