WITH ${replies}
SELECT response_id, (doc ->> '$.dt')::BIGINT AS dt, (doc ->> '$.id')::BIGINT AS id_, (doc ->> '$.cod')::BIGINT AS cod,
       json_transform(doc -> '$.sys', '{"sunset": "BIGINT", "country": "VARCHAR", "sunrise": "BIGINT"}') AS sys_,
       doc ->> '$.base' AS base,
       json_transform(doc -> '$.main',
           '{"temp": "DOUBLE", "humidity": "BIGINT", "pressure": "BIGINT", "temp_max": "DOUBLE",
           "temp_min": "DOUBLE", "sea_level": "BIGINT", "feels_like": "DOUBLE", "grnd_level": "BIGINT"}') AS main_,
       doc ->> '$.name' AS name,
       json_transform(doc -> '$.wind', '{"deg": "BIGINT", "speed": "DOUBLE"}') AS wind,
       json_transform(doc -> '$.coord', '{"lat": "DOUBLE", "lon": "DOUBLE"}') AS coord,
       json_transform(doc -> '$.clouds', '{"all": "BIGINT"}') AS clouds,
       list_transform(json_extract(doc, '$.weather[*]'), lambda item: {
           'id_': (item ->> '$.id')::BIGINT, 'icon': item ->> '$.icon',
           'main_': item ->> '$.main', 'description': item ->> '$.description'}) AS weather,
       (doc ->> '$.timezone')::BIGINT AS timezone, (doc ->> '$.visibility')::BIGINT AS visibility
FROM valid
