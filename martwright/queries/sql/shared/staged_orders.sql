${written_orders},
staged_orders AS (
    SELECT order_id, customer_id, order_status,
           timezone('America/Sao_Paulo', timezone('UTC', COLUMNS('_(timestamp|at|date)$')))
    FROM written_orders
),
kept_orders AS (SELECT * FROM staged_orders WHERE order_status IN ('shipped', 'approved', 'delivered'))
