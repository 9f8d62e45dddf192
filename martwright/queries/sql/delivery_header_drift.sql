WITH ${records},
declarations AS (
    SELECT upper(table_name) AS table_name, list(upper(column_name) ORDER BY ordinal_position) AS declared
    FROM information_schema.columns WHERE table_name LIKE 'shop%' GROUP BY ALL
    UNION ALL SELECT 'PRODUCT_CATEGORY_NAME_TRANSLATION', ['PRODUCT_CATEGORY_NAME', 'PRODUCT_CATEGORY_NAME_ENGLISH']
),
compared AS (
    SELECT path, table_name,
           list_sort([name FOR name IN declared IF NOT list_contains(header, name)]) AS missing_columns,
           list_sort([name FOR name IN list_distinct(header) IF NOT list_contains(declared, name)]) AS extra_columns,
           list_sort(list_distinct(list_filter(header, lambda name, place: list_position(header, name) < place)))
               AS repeated_columns,
           [list_position(header, name) FOR name IN declared IF list_contains(header, name)] AS places
    FROM headers JOIN arrivals USING (file_id) JOIN declarations USING (table_name)
    WHERE is_current AND header IS NOT NULL
)
SELECT * EXCLUDE (places), places != list_sort(places) AS is_reordered, false AS is_broken
FROM compared
WHERE len(missing_columns) + len(extra_columns) + len(repeated_columns) > 0 OR is_reordered
UNION ALL
SELECT path, table_name, NULL, NULL, NULL, NULL, true FROM headers JOIN arrivals USING (file_id)
WHERE is_current AND table_name IS NOT NULL AND header IS NULL
