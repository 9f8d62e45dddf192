WITH ${written_orders},
points AS (
    SELECT customer_unique_id, order_purchase_timestamp AS valid_from, customer_state, customer_city
    FROM written_orders JOIN shop_customers USING (customer_id)
    WHERE valid_from IS NOT NULL AND customer_unique_id IS NOT NULL AND customer_state IS NOT NULL
        AND customer_city IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY customer_unique_id, valid_from ORDER BY customer_state, customer_city) = 1
),
moves AS (
    SELECT * FROM points
    QUALIFY [customer_state, customer_city] IS DISTINCT FROM
            lag([customer_state, customer_city]) OVER (PARTITION BY customer_unique_id ORDER BY valid_from)
)
SELECT customer_unique_id, row_number() OVER in_order AS version, customer_state, customer_city, valid_from,
       lead(valid_from) OVER in_order AS valid_to
FROM moves WINDOW in_order AS (PARTITION BY customer_unique_id ORDER BY valid_from)
