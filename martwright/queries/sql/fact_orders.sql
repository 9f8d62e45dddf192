WITH ${staged_orders}
SELECT year(order_purchase_timestamp) AS order_purchase_year, order_status,
       count(DISTINCT order_id) AS cnt_distinct_order, count(DISTINCT customer_id) AS cnt_distinct_customer
FROM kept_orders GROUP BY ALL
