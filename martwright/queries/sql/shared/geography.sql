geography AS (
    SELECT order_purchase_year, order_status, customer_state, customer_city,
           count(DISTINCT order_id) AS cnt_distinct_order, count(DISTINCT customer_unique_id) AS cnt_distinct_customer
    FROM purchases GROUP BY ALL
)
