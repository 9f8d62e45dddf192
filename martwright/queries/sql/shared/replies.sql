-- DuckDB takes the first of a repeated key and accepts trailing commas; the tests of such bodies use Python instead.
documents AS (
    SELECT *, CASE WHEN json_valid(body) THEN CASE WHEN json_type(body) = 'OBJECT' THEN body::JSON END END AS doc
    FROM weather_responses
),
required AS (
    SELECT unnest(['dt', 'id', 'cod', 'timezone', 'visibility', 'main.humidity', 'main.pressure', 'main.sea_level',
                   'main.grnd_level', 'sys.sunset', 'sys.sunrise', 'wind.deg', 'clouds.all', 'weather.id']) AS field,
           'integer' AS expected
    UNION ALL SELECT unnest(['main.temp', 'main.temp_max', 'main.temp_min', 'main.feels_like', 'wind.speed',
                             'coord.lat', 'coord.lon']), 'number'
    UNION ALL SELECT unnest(['name', 'base', 'sys.country', 'weather.icon', 'weather.main', 'weather.description']),
    'VARCHAR'
    UNION ALL SELECT unnest(['main', 'sys', 'wind', 'coord', 'clouds']), 'OBJECT'
    UNION ALL SELECT 'weather', 'ARRAY'
),
containers AS (
    SELECT response_id, '' AS prefix, doc AS node FROM documents
    UNION ALL SELECT response_id, name || '.', doc -> ('$.' || name)
              FROM (SELECT *, unnest(['main', 'sys', 'wind', 'coord', 'clouds']) AS name FROM documents)
    UNION ALL SELECT response_id, 'weather.', unnest(json_extract(doc, '$.weather[*]')) FROM documents
),
found AS (
    SELECT response_id, field, expected, json_type(node, '$.' || field[length(prefix) + 1:]) AS kind,
           node ->> ('$.' || field[length(prefix) + 1:]) AS text
    FROM containers JOIN required ON prefix = regexp_extract(field, '.*\.') WHERE json_type(node) = 'OBJECT'
),
faults AS (
    SELECT response_id, field, coalesce(kind, 'NULL') = 'NULL' AS is_missing FROM found
    WHERE NOT coalesce(CASE
        WHEN expected NOT IN ('integer', 'number') THEN kind = expected
        WHEN kind NOT IN ('BIGINT', 'UBIGINT', 'DOUBLE') AND NOT regexp_full_match(text, ${plain_number}) THEN false
        WHEN expected = 'number' THEN text IS NOT NULL
        ELSE try_cast(text AS DOUBLE) % 1 = 0 AND try_cast(text AS BIGINT) IS NOT NULL
             AND (field != 'dt' OR try_cast(text AS BIGINT) BETWEEN 0 AND 253402300799) END, false)
    UNION ALL SELECT response_id, 'weather', false FROM containers
              WHERE prefix = 'weather.' AND json_type(node) IS DISTINCT FROM 'OBJECT'
),
valid AS MATERIALIZED (SELECT * FROM documents ANTI JOIN faults USING (response_id) WHERE doc IS NOT NULL),
readings AS (
    SELECT response_id, requested_city, fetched_at, (doc ->> '$.id')::BIGINT AS city_id,
           make_timestamp((doc ->> '$.dt')::BIGINT * 1000000) AS observed_at, doc ->> '$.name' AS city,
           (doc ->> '$.main.temp')::DOUBLE AS temperature, (doc ->> '$.main.humidity')::BIGINT AS humidity,
           (doc ->> '$.timezone')::BIGINT AS utc_offset,
           json_extract_string(doc, '$.weather[*].description') AS descriptions
    FROM valid
),
history AS (
    SELECT * FROM readings
    QUALIFY row_number() OVER (PARTITION BY city_id, observed_at ORDER BY fetched_at DESC, response_id DESC) = 1
)
