WITH ${purchases},
bought AS (
    SELECT customer_unique_id, order_id, min(order_purchase_date) AS first_day, max(order_purchase_date) AS last_day
    FROM purchases WHERE customer_unique_id IS NOT NULL AND order_id IS NOT NULL AND order_purchase_date IS NOT NULL
    GROUP BY ALL
),
people AS (
    SELECT customer_unique_id, min(first_day) AS first_purchase_date, max(last_day) AS last_purchase_date,
           count(DISTINCT order_id) AS order_count, coalesce(sum(payment_value), 0)::DECIMAL(22, 2) AS total_paid
    FROM bought LEFT JOIN (SELECT DISTINCT * FROM shop_order_payments) USING (order_id)
    GROUP BY ALL
)
SELECT *, 1 + 5 * (rank() OVER (ORDER BY last_purchase_date) - 1) // count(*) OVER () AS recency_score,
       1 + 5 * (rank() OVER (ORDER BY order_count) - 1) // count(*) OVER () AS frequency_score,
       1 + 5 * (rank() OVER (ORDER BY total_paid) - 1) // count(*) OVER () AS value_score
FROM people
