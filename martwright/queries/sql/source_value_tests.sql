WITH counted(table_name, test_name, failures) AS (
    SELECT 'shop_orders', 'accepted_values_order_status', count(*) FROM shop_orders
    WHERE order_status NOT IN ('created', 'approved', 'invoiced', 'processing', 'shipped', 'delivered', 'canceled',
                               'unavailable')
    UNION ALL SELECT 'shop_order_items', 'price_non_negative', count(*) FROM shop_order_items
    WHERE price < 0
    UNION ALL SELECT 'shop_order_items', 'freight_value_non_negative', count(*) FROM shop_order_items
    WHERE freight_value < 0
    UNION ALL SELECT 'shop_order_payments', 'payment_value_non_negative', count(*) FROM shop_order_payments
    WHERE payment_value < 0
    UNION ALL SELECT 'shop_order_reviews', 'review_score_in_range', count(*) FROM shop_order_reviews
    WHERE review_score NOT BETWEEN 1 AND 5
    UNION ALL SELECT 'shop_products', 'product_weight_g_positive', count(*) FROM shop_products
    WHERE product_weight_g <= 0
    UNION ALL SELECT 'shop_geolocation', 'geolocation_lat_in_range', count(*) FROM shop_geolocation
    WHERE isnan(geolocation_lat) OR abs(geolocation_lat) > 90
    UNION ALL SELECT 'shop_geolocation', 'geolocation_lng_in_range', count(*) FROM shop_geolocation
    WHERE isnan(geolocation_lng) OR abs(geolocation_lng) > 180
)
SELECT table_name, test_name, 'warn' AS severity, failures, if(failures = 0, 'pass', 'warn') AS status FROM counted
