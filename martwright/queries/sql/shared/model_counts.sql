${purchases}, ${geography},
model_counts AS (
    SELECT 'stg_orders' AS model_name, 'view' AS materialized, count(*) AS row_count FROM shop_orders
    UNION ALL SELECT 'stg_customers', 'view', count(*) FROM shop_customers
    UNION ALL SELECT 'int_orders_clean', 'view', count(*) FROM kept_orders
    UNION ALL SELECT 'int_orders_join_customers', 'view', count(*) FROM purchases
    UNION ALL SELECT 'fact_orders', 'table', count(DISTINCT (year(order_purchase_timestamp), order_status))
              FROM kept_orders
    UNION ALL SELECT 'fact_orders_geography', 'table', count(*) FROM geography
)
