WITH ${records}, ${delivered_orders}, ${current_versions},
reports AS (
    SELECT order_id, order_status, arrived_at FROM delivered_orders
    WHERE order_id IS NOT NULL AND order_status IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY order_id, arrived_at ORDER BY file_id DESC, record_number DESC) = 1
    UNION ALL SELECT order_id, order_status, NULL FROM current_versions WHERE order_status IS NOT NULL
),
changes AS (
    SELECT * FROM reports
    QUALIFY order_status IS DISTINCT FROM lag(order_status) OVER (PARTITION BY order_id ORDER BY arrived_at NULLS FIRST)
)
SELECT order_id, row_number() OVER in_order AS version, order_status, arrived_at AS valid_from,
       lead(arrived_at) OVER in_order AS valid_to
FROM changes
WINDOW in_order AS (PARTITION BY order_id ORDER BY arrived_at NULLS FIRST)
