WITH ${records}
SELECT path AS file_name, table_name, file_id, count(*) AS rows_loaded FROM records WHERE table_name IS NOT NULL
GROUP BY path, table_name, file_id, arrived_at
QUALIFY row_number() OVER (PARTITION BY path ORDER BY arrived_at, file_id) = 1
