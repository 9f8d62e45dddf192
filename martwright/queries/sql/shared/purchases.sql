${staged_orders},
purchases AS (
    SELECT order_id, customer_id, order_status, order_purchase_timestamp,
           order_purchase_timestamp::DATE AS order_purchase_date, year(order_purchase_timestamp) AS order_purchase_year,
           customer_unique_id, customer_city, customer_state
    FROM kept_orders JOIN shop_customers USING (customer_id)
)
