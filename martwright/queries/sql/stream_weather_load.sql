WITH ${replies}
SELECT response_id, city, temperature::FLOAT AS temperature, humidity::FLOAT AS humidity,
       coalesce(array_to_string(descriptions, '\n'), '') AS weather_description,
       strftime(observed_at, '%Y-%m-%dT%H:%M:%SZ') AS observed_at
FROM readings
