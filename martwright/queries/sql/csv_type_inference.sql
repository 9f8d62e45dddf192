WITH ${records}
SELECT table_name, column_name,
       CASE WHEN bool_and(regexp_full_match(value, '-?\d{1,18}')) THEN 'bigint'
            WHEN bool_and(regexp_full_match(value, ${plain_number})) THEN 'double' ELSE 'string' END AS inferred_type,
       count(DISTINCT file_id) AS file_count, count(*) FILTER (regexp_full_match(value, '0\d+')) AS leading_zero_count
FROM cells WHERE is_current AND table_name IS NOT NULL GROUP BY ALL
