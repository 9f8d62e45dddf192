WITH ${staged_orders}
SELECT * FROM kept_orders
