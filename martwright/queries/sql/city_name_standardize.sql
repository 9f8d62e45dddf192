WITH mentions AS (
    SELECT customer_state AS state_code, customer_city AS raw_city FROM shop_customers
    UNION ALL SELECT seller_state, seller_city FROM shop_sellers
    UNION ALL SELECT geolocation_state, geolocation_city FROM shop_geolocation
),
spellings AS (
    SELECT *, count(*) AS row_count,
           trim(regexp_replace(lower(strip_accents(raw_city)), ' +', ' ', 'g'), ' ') AS city_key
    FROM mentions WHERE state_code IS NOT NULL AND raw_city IS NOT NULL GROUP BY ALL
)
SELECT *, first(raw_city) OVER (PARTITION BY state_code, city_key ORDER BY row_count DESC, raw_city) AS standard_city
FROM spellings
