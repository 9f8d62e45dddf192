versions AS (
    SELECT *, count(*) AS copies,
           len(list_filter([order_purchase_timestamp, order_approved_at, order_delivered_carrier_date,
                       order_delivered_customer_date],
               lambda step: length(step) = 19 AND step >= '0001'
                            AND strftime(try_strptime(step, '%Y-%m-%d %H:%M:%S'), '%Y-%m-%d %H:%M:%S') = step)) AS steps
    FROM shop_orders WHERE order_id IS NOT NULL GROUP BY ALL
),
current_versions AS (
    SELECT * EXCLUDE (copies, steps), (sum(copies) OVER same_id)::BIGINT AS row_count,
           count(*) OVER same_id AS version_count
    FROM versions WINDOW same_id AS (PARTITION BY order_id)
    QUALIFY row_number() OVER (
        PARTITION BY order_id ORDER BY steps DESC, customer_id, order_status,
                                       order_purchase_timestamp, order_approved_at,
                                       order_delivered_carrier_date, order_delivered_customer_date,
                                       order_estimated_delivery_date) = 1
)
