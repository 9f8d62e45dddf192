listed AS (
    SELECT 'shop_' || kind || '_dataset.csv' AS base_name, upper('shop_' || kind) AS table_name
    FROM unnest(['orders', 'customers', 'order_items', 'order_payments', 'order_reviews', 'products', 'sellers',
                 'geolocation']) kinds(kind)
    UNION ALL SELECT 'product_category_name_translation.csv', 'PRODUCT_CATEGORY_NAME_TRANSLATION'
),
arrivals AS (
    SELECT *, folder || '/' || base_name AS path,
           lead(file_id) OVER in_order IS NULL AS is_current, lag(file_id) OVER in_order AS previous_file_id
    FROM landed_files LEFT JOIN listed USING (base_name)
    WINDOW in_order AS (PARTITION BY folder || '/' || base_name ORDER BY arrived_at, file_id)
)
