WITH ${purchases}
SELECT CASE grouping(order_purchase_year, customer_state, customer_city)
           WHEN 0 THEN 'city' WHEN 1 THEN 'state' WHEN 3 THEN 'year' ELSE 'total' END AS level,
       order_purchase_year, customer_state, customer_city,
       count(DISTINCT order_id) AS cnt_distinct_order, count(DISTINCT customer_unique_id) AS cnt_distinct_customer
FROM purchases GROUP BY ROLLUP (order_purchase_year, customer_state, customer_city)
