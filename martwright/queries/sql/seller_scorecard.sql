WITH items AS (SELECT DISTINCT * FROM shop_order_items WHERE seller_id IS NOT NULL),
scores AS (
    SELECT order_id, avg(review_score) AS score FROM (SELECT DISTINCT * FROM shop_order_reviews)
    WHERE review_score BETWEEN 1 AND 5 GROUP BY ALL
),
volumes AS (
    SELECT seller_id, count(*) AS item_count, count(DISTINCT order_id) AS order_count,
           sum(coalesce(price, 0))::DECIMAL(22, 2) AS revenue
    FROM items GROUP BY ALL
),
ratings AS (
    SELECT seller_id, count(score) AS reviewed_orders, avg(score) AS mean_score
    FROM (SELECT DISTINCT seller_id, order_id FROM items) LEFT JOIN scores USING (order_id) GROUP BY ALL
),
states AS (SELECT seller_id, min(seller_state) AS seller_state FROM shop_sellers GROUP BY ALL)
SELECT seller_id, seller_state, item_count, order_count, revenue, reviewed_orders, mean_score
FROM volumes JOIN ratings USING (seller_id) LEFT JOIN states USING (seller_id)
