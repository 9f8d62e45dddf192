WITH ${written_orders},
failures AS (
    SELECT 'approved_before_purchase' AS test_name, order_id
    FROM written_orders WHERE order_approved_at < order_purchase_timestamp
    UNION ALL SELECT 'carrier_before_approval', order_id
    FROM written_orders WHERE order_delivered_carrier_date < order_approved_at
    UNION ALL SELECT 'delivery_before_carrier', order_id FROM written_orders
              WHERE order_delivered_customer_date < order_delivered_carrier_date
    UNION ALL SELECT 'delivered_without_date', order_id FROM written_orders
              WHERE order_status = 'delivered' AND order_delivered_customer_date IS NULL
)
SELECT *, count(*) AS failing_rows FROM failures GROUP BY ALL
