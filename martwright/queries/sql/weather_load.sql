WITH ${replies},
flat AS (SELECT *, array_to_string(descriptions, '\n') AS description FROM readings)
SELECT CASE WHEN city NOT IN ${missing_markers} THEN city END AS "CITY",
       temperature::FLOAT AS "TEMPERATURE", humidity::FLOAT AS "HUMIDITY",
       CASE WHEN description NOT IN ${missing_markers} THEN description END AS "WEATHER_DESCRIPTION",
       observed_at AS "TIMESTAMP"
FROM flat
