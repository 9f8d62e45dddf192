WITH bills AS (
    SELECT order_id, sum(coalesce(price, 0) + coalesce(freight_value, 0))::DECIMAL(22, 2) AS billed
    FROM (SELECT DISTINCT * FROM shop_order_items) WHERE order_id IS NOT NULL GROUP BY ALL
),
payments AS (
    SELECT order_id, sum(coalesce(payment_value, 0))::DECIMAL(22, 2) AS paid
    FROM (SELECT DISTINCT * FROM shop_order_payments) WHERE order_id IS NOT NULL GROUP BY ALL
)
SELECT order_id, billed, paid, (paid - billed)::DECIMAL(22, 2) AS difference,
       CASE WHEN billed IS NULL THEN 'no_items' WHEN paid IS NULL THEN 'no_payment'
            WHEN paid = billed THEN 'balanced' WHEN paid > billed THEN 'overpaid' ELSE 'underpaid' END AS outcome
FROM bills FULL JOIN payments USING (order_id)
