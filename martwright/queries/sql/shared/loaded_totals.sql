${records},
loaded_totals AS (
    SELECT table_name, count(DISTINCT (file_id, record_number)) AS row_count, count(DISTINCT file_id) AS path_count,
           count(value) AS value_count, coalesce(sum(length(value)), 0)::BIGINT AS total_chars
    FROM cells WHERE is_current AND table_name IS NOT NULL GROUP BY ALL
)
