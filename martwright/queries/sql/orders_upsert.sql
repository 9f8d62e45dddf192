WITH ${records}, ${delivered_orders},
winners AS (
    SELECT * EXCLUDE (arrived_at, record_number, is_current) FROM delivered_orders WHERE order_id IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY order_id ORDER BY arrived_at DESC, file_id DESC, record_number DESC) = 1
)
SELECT * EXCLUDE (file_id), if(order_id IN (SELECT order_id FROM shop_orders), 'updated', 'inserted') AS merge_action,
       file_id
FROM winners
UNION ALL SELECT *, 'kept', NULL FROM shop_orders ANTI JOIN winners USING (order_id)
