WITH RECURSIVE people AS (
    SELECT DISTINCT customer_id, customer_unique_id FROM shop_customers WHERE customer_unique_id IS NOT NULL
),
reached AS (
    SELECT customer_unique_id, customer_unique_id AS other FROM people
    UNION
    SELECT reached.customer_unique_id, b.customer_unique_id
    FROM reached JOIN people a ON a.customer_unique_id = other JOIN people b ON a.customer_id = b.customer_id
)
SELECT customer_unique_id, min(other) AS group_id, count(*) AS group_size FROM reached GROUP BY ALL
