WITH ${replies}
SELECT city_id, response_id, city, observed_at, temperature, humidity FROM history
QUALIFY row_number() OVER (PARTITION BY city_id ORDER BY observed_at DESC) = 1
