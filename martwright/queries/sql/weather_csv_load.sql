WITH ${records},
texts AS (
    SELECT fields[list_position(header, 'CITY')] AS city, fields[list_position(header, 'TEMPERATURE')] AS temperature,
           fields[list_position(header, 'HUMIDITY')] AS humidity,
           fields[list_position(header, 'WEATHER_DESCRIPTION')] AS description,
           fields[list_position(header, 'TIMESTAMP')] AS instant
    FROM records WHERE base_name = 'weather.csv' AND is_current
)
SELECT CASE WHEN city NOT IN ${missing_markers} THEN city END AS "CITY",
       CASE WHEN regexp_full_match(temperature, ${plain_number})
           THEN try_cast(temperature AS FLOAT) END AS "TEMPERATURE",
       CASE WHEN regexp_full_match(humidity, ${plain_number}) THEN try_cast(humidity AS FLOAT) END AS "HUMIDITY",
       CASE WHEN description NOT IN ${missing_markers} THEN description END AS "WEATHER_DESCRIPTION",
       CASE WHEN regexp_full_match(instant, '\d{4}-\d\d-\d\dT([01]\d|2[0-3]):[0-5]\d:[0-5]\d(Z|[+-]\d\d:[0-5]\d)')
                 AND instant >= '0001' AND instant[21:] <= '18:00'
            THEN timezone('UTC', try_cast(instant AS TIMESTAMPTZ)) END AS "TIMESTAMP"
FROM texts
