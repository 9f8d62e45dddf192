zip_points AS (
    SELECT try_cast(geolocation_zip_code_prefix AS INTEGER) AS zip, geolocation_lat AS lat, geolocation_lng AS lng,
           geolocation_state AS state_code, geolocation_city AS city
    FROM shop_geolocation
    WHERE regexp_full_match(geolocation_zip_code_prefix, '\d{1,9}')
      AND geolocation_lat BETWEEN -90 AND 90 AND geolocation_lng BETWEEN -180 AND 180
      -- Parquet statistics leave NaN out, so DuckDB may drop the range test as always true.
      AND isfinite(geolocation_lat + geolocation_lng)
)
