WITH keyed AS (
    SELECT 'shop_orders' AS table_name, [order_id] AS key, to_json(t) AS whole FROM shop_orders t
    UNION ALL SELECT 'shop_customers', [customer_id], to_json(t) FROM shop_customers t
    UNION ALL SELECT 'shop_order_items', [order_id, order_item_id::VARCHAR], to_json(t) FROM shop_order_items t
    UNION ALL SELECT 'shop_order_payments', [order_id, payment_sequential::VARCHAR], to_json(t)
    FROM shop_order_payments t
    UNION ALL SELECT 'shop_order_reviews', [review_id], to_json(t) FROM shop_order_reviews t
    UNION ALL SELECT 'shop_products', [product_id], to_json(t) FROM shop_products t
    UNION ALL SELECT 'shop_sellers', [seller_id], to_json(t) FROM shop_sellers t
),
keys AS (
    SELECT table_name, list_count(key) < len(key) AS is_null, count(*) AS n, count(DISTINCT whole) AS versions
    FROM keyed GROUP BY table_name, key
    UNION ALL SELECT unnest(['shop_orders', 'shop_customers', 'shop_order_items', 'shop_order_payments',
            'shop_order_reviews',
                             'shop_products', 'shop_sellers']), true, 0, 0
)
SELECT table_name, sum(n)::BIGINT AS row_count, sum(n - versions)::BIGINT AS copied_rows,
       (sum(n) FILTER (is_null))::BIGINT AS null_key_rows, count(*) FILTER (NOT is_null AND n > 1) AS repeated_keys,
       count(*) FILTER (NOT is_null AND versions > 1) AS conflicting_keys,
       if(null_key_rows + repeated_keys > 0, 'warn', 'pass') AS status
FROM keys GROUP BY table_name
