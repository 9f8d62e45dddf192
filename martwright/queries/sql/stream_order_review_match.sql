WITH ${written_orders},
orders AS (
    SELECT DISTINCT order_id, order_purchase_timestamp AS purchased_at FROM written_orders
    WHERE order_id IS NOT NULL AND purchased_at IS NOT NULL
),
reviews AS (
    SELECT DISTINCT order_id, review_id, review_score, try_cast(review_answer_timestamp AS TIMESTAMP) AS answered_at
    FROM shop_order_reviews
    WHERE regexp_full_match(review_answer_timestamp, '\d{4}-\d\d-\d\d ([01]\d|2[0-3]):[0-5]\d:[0-5]\d')
)
SELECT orders.*, review_id, review_score, answered_at
FROM orders LEFT JOIN reviews
  ON orders.order_id = reviews.order_id AND answered_at BETWEEN purchased_at AND purchased_at + INTERVAL 60 DAY
