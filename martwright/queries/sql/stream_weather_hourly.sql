WITH ${replies}
SELECT city_id, date_trunc('hour', observed_at) AS hour_start, count(*) AS reading_count,
       min(temperature) AS min_temperature, max(temperature) AS max_temperature,
       avg(temperature) AS mean_temperature, avg(humidity) AS mean_humidity
FROM history GROUP BY ALL
