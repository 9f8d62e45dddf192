WITH ${replies},
dated AS (SELECT *, (observed_at + to_seconds(utc_offset))::DATE AS local_date FROM history),
top AS (
    SELECT city_id, local_date, description AS top_description
    FROM (SELECT city_id, local_date, unnest(descriptions) AS description FROM dated)
    GROUP BY city_id, local_date, description
    QUALIFY row_number() OVER (PARTITION BY city_id, local_date ORDER BY count(*) DESC, description) = 1
)
SELECT city_id, local_date, count(*) AS reading_count, min(temperature) AS min_temperature,
       max(temperature) AS max_temperature,
       avg(temperature) AS mean_temperature, avg(humidity) AS mean_humidity, top_description
FROM dated LEFT JOIN top USING (city_id, local_date) GROUP BY ALL
