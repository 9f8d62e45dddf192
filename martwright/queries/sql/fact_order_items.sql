WITH ${purchases},
chosen AS (
    SELECT * FROM purchases QUALIFY row_number() OVER (
        PARTITION BY order_id
        ORDER BY order_purchase_timestamp, order_status, customer_unique_id, customer_state, customer_city) = 1
)
SELECT order_id, order_item_id, order_status, order_purchase_date, customer_unique_id, customer_state, customer_city,
       product_id, seller_id, price, freight_value
FROM (SELECT DISTINCT * FROM shop_order_items) JOIN chosen USING (order_id)
