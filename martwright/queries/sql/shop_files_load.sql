WITH ${records},
sizes AS (SELECT table_name, count(*) AS row_count FROM records WHERE is_current GROUP BY ALL)
SELECT table_name, column_name, row_count, row_count - count(value) AS null_count,
       count(DISTINCT value) AS distinct_count,
       coalesce(sum(length(value)), 0)::BIGINT AS total_chars
FROM cells JOIN sizes USING (table_name) WHERE is_current GROUP BY table_name, column_name, row_count
