WITH ${purchases},
days AS (
    SELECT customer_state, order_purchase_date,
           count(DISTINCT order_id) AS cnt_distinct_order, count(DISTINCT customer_unique_id) AS cnt_distinct_customer
    FROM purchases WHERE order_purchase_date IS NOT NULL GROUP BY ALL
),
visible AS (
    SELECT customer_state, customer_unique_id, order_purchase_date + unnest(range(28))::INTEGER AS day FROM purchases
)
SELECT days.*, count(DISTINCT customer_unique_id) AS customers_28d
FROM days JOIN visible ON days.customer_state IS NOT DISTINCT FROM visible.customer_state AND order_purchase_date = day
GROUP BY ALL
