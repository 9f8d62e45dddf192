WITH ${written_orders},
deliveries AS (
    SELECT DISTINCT order_id, customer_state, order_purchase_timestamp AS purchased,
                    order_delivered_customer_date AS delivered, order_estimated_delivery_date AS promised
    FROM written_orders JOIN shop_customers USING (customer_id)
    WHERE order_status = 'delivered' AND order_id IS NOT NULL AND promised IS NOT NULL AND delivered >= purchased
)
SELECT customer_state, date_trunc('month', purchased)::DATE AS purchase_month, count(*) AS deliveries,
       count(*) FILTER (delivered::DATE > promised::DATE) AS late_deliveries, late_deliveries / count(*) AS late_share,
       avg(date_diff('second', purchased, delivered) / 86400) AS mean_days,
       median(date_diff('second', purchased, delivered) / 86400) AS median_days
FROM deliveries GROUP BY 1, 2
