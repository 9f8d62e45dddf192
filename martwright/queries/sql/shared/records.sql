${arrivals},
-- Listed files are ISO-8859-1: each byte becomes the code point of its number, by way of a JSON escape.
file_texts AS (
    SELECT file_id, CASE WHEN table_name IS NULL THEN decode(content, 'replace')
                         ELSE ('"' || regexp_replace(hex(content), '(..)', '\\u00\1', 'g') || '"') ->> '$' END AS text
    FROM arrivals
),
file_lines AS (
    SELECT file_id, unnest(lines) AS line, generate_subscripts(lines, 1) - 1 AS record_number
    FROM (
        SELECT file_id, list_filter(
            list_transform(
                regexp_extract_all(text, '(?:"(?:[^"]|"")*"?)?[^,\n]*(?:,(?:"(?:[^"]|"")*"?)?[^,\n]*)*(?:\n|$)'),
                lambda line: regexp_replace(line, '\r?\n$', '')),
            lambda line: line != '') AS lines
        FROM file_texts)
),
line_fields AS (
    SELECT *, CASE WHEN regexp_full_match(line || ',', '(?:(?:"(?:[^"]|"")*"|[^,"]*),)*') THEN list_transform(
                  regexp_extract_all(line || ',', '(?:"(?:[^"]|"")*"|[^,"]*),'),
                  lambda field: nullif(if(field[1] = '"', replace(field[2:-3], '""', '"'), field[:-2]), '')) END
                      AS fields
    FROM file_lines
),
headers AS (
    SELECT file_id, list_transform(fields, lambda name: upper(name)) AS header FROM line_fields WHERE record_number = 0
),
all_records AS (
    SELECT * EXCLUDE (content), coalesce(len(fields) = len(header), false) AS is_well_formed
    FROM line_fields JOIN headers USING (file_id) JOIN arrivals USING (file_id) WHERE record_number > 0
),
records AS (SELECT * FROM all_records WHERE is_well_formed),
cells AS (
    SELECT file_id, table_name, is_current, record_number, column_name,
           fields[list_position(header, column_name)] AS value
    FROM (SELECT *, unnest(list_distinct(header)) AS column_name FROM records)
)
