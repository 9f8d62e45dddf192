WITH ${staged_orders},
months AS (
    SELECT order_id, date_trunc('month', min(order_purchase_timestamp))::DATE AS purchase_month FROM kept_orders
    WHERE order_purchase_timestamp IS NOT NULL GROUP BY ALL
),
categories AS (SELECT product_id, min(product_category_name) AS product_category_name FROM shop_products GROUP BY ALL)
SELECT purchase_month, product_category_name, count(*) AS item_count, count(DISTINCT order_id) AS cnt_distinct_order,
       sum(coalesce(price, 0))::DECIMAL(22, 2) AS revenue, sum(coalesce(freight_value, 0))::DECIMAL(22, 2) AS freight
FROM (SELECT DISTINCT * FROM shop_order_items) JOIN months USING (order_id) LEFT JOIN categories USING (product_id)
GROUP BY ALL
