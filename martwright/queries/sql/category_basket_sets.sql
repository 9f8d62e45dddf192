WITH RECURSIVE bought AS (
    SELECT DISTINCT order_id, category
    FROM shop_order_items
    JOIN (SELECT product_id, min(product_category_name) AS category FROM shop_products GROUP BY ALL) USING (product_id)
    WHERE order_id IS NOT NULL AND category IS NOT NULL
),
baskets AS (SELECT count(DISTINCT order_id) AS total FROM bought),
contained AS (
    SELECT order_id, [category] AS categories FROM bought
    UNION ALL
    SELECT order_id, list_append(categories, category)
    FROM contained JOIN bought USING (order_id) WHERE category > categories[-1]
    QUALIFY count(*) OVER (PARTITION BY categories, category) >= greatest(2, (SELECT total FROM baskets) / 5000)
)
SELECT categories, len(categories)::INTEGER AS set_size, count(*) AS order_count,
       count(*) / (SELECT total FROM baskets) AS support
FROM contained WHERE len(categories) >= 2 GROUP BY categories
