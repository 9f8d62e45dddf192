written_orders AS (
    SELECT order_id, customer_id, order_status,
           CASE WHEN regexp_full_match(COLUMNS('_(timestamp|at|date)$'),
               '\d{4}-\d\d-\d\d ([01]\d|2[0-3]):[0-5]\d:[0-5]\d')
                     AND COLUMNS('_(timestamp|at|date)$') >= '0001'
                THEN try_cast(COLUMNS('_(timestamp|at|date)$') AS TIMESTAMP) END
    FROM shop_orders
)
