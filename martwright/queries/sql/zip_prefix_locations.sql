WITH ${zip_points},
centres AS (
    SELECT zip, count(*) AS point_count, median(lat) AS median_lat, median(lng) AS median_lng
    FROM (SELECT DISTINCT zip, lat, lng FROM zip_points) GROUP BY zip
),
names AS (
    SELECT zip, state_code, city
    FROM zip_points WHERE state_code IS NOT NULL AND city IS NOT NULL GROUP BY zip, state_code, city
    QUALIFY row_number() OVER (PARTITION BY zip ORDER BY count(*) DESC, state_code, city) = 1
)
SELECT zip AS zip_code_prefix, * EXCLUDE (zip) FROM centres LEFT JOIN names USING (zip)
