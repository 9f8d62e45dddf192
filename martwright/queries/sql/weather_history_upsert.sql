WITH ${replies}
SELECT city_id, observed_at, response_id, city, temperature, humidity FROM history
