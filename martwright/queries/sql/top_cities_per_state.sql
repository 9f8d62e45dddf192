WITH ${purchases},
buyers AS (
    SELECT * FROM (SELECT order_purchase_year, customer_state, customer_city, customer_unique_id FROM purchases)
    WHERE COLUMNS(*) IS NOT NULL
),
cities AS (
    SELECT * EXCLUDE (customer_unique_id), count(DISTINCT customer_unique_id) AS people FROM buyers GROUP BY ALL
),
states AS (
    SELECT order_purchase_year, customer_state, count(DISTINCT customer_unique_id) AS state_people
    FROM buyers GROUP BY ALL
)
SELECT order_purchase_year, customer_state,
       (row_number() OVER (PARTITION BY order_purchase_year, customer_state
               ORDER BY people DESC, customer_city))::INTEGER AS city_rank,
       customer_city, people AS cnt_distinct_customer, people / state_people AS customer_share
FROM cities JOIN states USING (order_purchase_year, customer_state) QUALIFY city_rank <= 3
