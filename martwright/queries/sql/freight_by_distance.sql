WITH ${zip_points},
positions AS (
    SELECT zip, radians(avg(lat)) AS lat, radians(avg(lng)) AS lng
    FROM (SELECT DISTINCT zip, lat, lng FROM zip_points) GROUP BY zip
),
origins AS (
    SELECT seller_id, min(try_cast(seller_zip_code_prefix AS INTEGER)) AS zip FROM shop_sellers
    WHERE regexp_full_match(seller_zip_code_prefix, '\d{1,9}') GROUP BY ALL
),
destinations AS (
    SELECT order_id, min(try_cast(customer_zip_code_prefix AS INTEGER)) AS zip
    FROM shop_orders JOIN shop_customers USING (customer_id)
    WHERE regexp_full_match(customer_zip_code_prefix, '\d{1,9}') GROUP BY ALL
),
distances AS (
    SELECT freight_value, 2 * 6371 * asin(sqrt(
               sin((b.lat - a.lat) / 2) ^ 2 + cos(a.lat) * cos(b.lat) * sin((b.lng - a.lng) / 2) ^ 2)) AS km
    FROM (SELECT DISTINCT * FROM shop_order_items)
    LEFT JOIN origins USING (seller_id) LEFT JOIN destinations USING (order_id)
    LEFT JOIN positions a ON a.zip = origins.zip LEFT JOIN positions b ON b.zip = destinations.zip
)
SELECT floor(km / 100)::INTEGER * 100 AS band_km, count(*) AS item_count, avg(km) AS mean_km,
       avg(freight_value) AS mean_freight
FROM distances GROUP BY ALL
