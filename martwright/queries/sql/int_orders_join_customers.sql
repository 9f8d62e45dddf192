WITH ${purchases}
SELECT * EXCLUDE (order_purchase_timestamp, order_purchase_year) FROM purchases
