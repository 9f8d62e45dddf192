WITH ${replies}, ${written_orders},
events AS (
    SELECT DISTINCT order_id, customer_city, order_purchase_timestamp AS purchased_at
    FROM written_orders JOIN shop_customers USING (customer_id)
    WHERE order_status IN ('shipped', 'approved', 'delivered')
      AND order_id IS NOT NULL AND customer_city IS NOT NULL AND order_purchase_timestamp IS NOT NULL
),
weather AS (
    SELECT * FROM readings
    QUALIFY row_number() OVER (PARTITION BY requested_city, observed_at ORDER BY fetched_at DESC, response_id DESC) = 1
)
SELECT events.*, response_id, temperature, humidity,
       date_diff('second', observed_at, purchased_at) AS reading_age_seconds
FROM events ASOF LEFT JOIN weather ON customer_city = requested_city AND purchased_at >= observed_at
