WITH links(child_table, column_name) AS (
    VALUES ('shop_orders', 'customer_id'), ('shop_order_items', 'order_id'), ('shop_order_payments', 'order_id'),
           ('shop_order_reviews', 'order_id'), ('shop_order_items', 'product_id'), ('shop_order_items', 'seller_id')
),
children AS (
    SELECT 'shop_orders' AS child_table, 'customer_id' AS column_name, customer_id AS key FROM shop_orders
    UNION ALL SELECT 'shop_order_items', 'order_id', order_id FROM shop_order_items
    UNION ALL SELECT 'shop_order_payments', 'order_id', order_id FROM shop_order_payments
    UNION ALL SELECT 'shop_order_reviews', 'order_id', order_id FROM shop_order_reviews
    UNION ALL SELECT 'shop_order_items', 'product_id', product_id FROM shop_order_items
    UNION ALL SELECT 'shop_order_items', 'seller_id', seller_id FROM shop_order_items
),
parents AS (
    SELECT 'customer_id' AS column_name, customer_id AS key, count(*) AS matches FROM shop_customers GROUP BY ALL
    UNION ALL SELECT 'order_id', order_id, count(*) FROM shop_orders GROUP BY ALL
    UNION ALL SELECT 'product_id', product_id, count(*) FROM shop_products GROUP BY ALL
    UNION ALL SELECT 'seller_id', seller_id, count(*) FROM shop_sellers GROUP BY ALL
)
SELECT child_table, column_name, count(children.child_table) AS child_rows,
       count(children.child_table) - count(children.key) AS null_rows,
       count(children.key) - count(matches) AS orphan_rows,
       count(*) FILTER (matches > 1) AS multiplied_rows, coalesce(sum(matches), 0)::BIGINT AS joined_rows
FROM links LEFT JOIN children USING (child_table, column_name) LEFT JOIN parents USING (column_name, key)
GROUP BY child_table, column_name
