WITH times AS (
    UNPIVOT (SELECT COLUMNS('_(timestamp|at|date)$') FROM shop_orders)
    ON COLUMNS(*) INTO NAME column_name VALUE raw_value
)
SELECT 'shop_orders' AS source_table, column_name, raw_value, count(*) AS row_count FROM times
WHERE strftime(try_strptime(raw_value, '%Y-%m-%d %H:%M:%S'), '%Y-%m-%d %H:%M:%S') IS DISTINCT FROM raw_value
   OR length(raw_value) != 19 OR raw_value < '0001'
GROUP BY ALL
UNION ALL
SELECT 'shop_customers', 'customer_zip_code_prefix', customer_zip_code_prefix, count(*) FROM shop_customers
WHERE NOT regexp_full_match(customer_zip_code_prefix, '\d{1,9}')
GROUP BY ALL
