WITH ${records},
sized AS (
    SELECT path, file_id, arrived_at, rows_loaded
    FROM arrivals LEFT JOIN (SELECT file_id, count(*) AS rows_loaded FROM records GROUP BY ALL) USING (file_id)
    WHERE table_name IS NOT NULL AND path NOT IN (SELECT file_name FROM loaded_files)
),
offered AS (
    SELECT * FROM (SELECT *, 1 AS load_run FROM sized WHERE arrived_at < '2020-04-01' UNION ALL SELECT *, 2 FROM sized)
    QUALIFY row_number() OVER (PARTITION BY path, load_run ORDER BY arrived_at DESC, file_id DESC) = 1
)
SELECT path AS file_name, load_run, file_id, rows_loaded FROM offered WHERE rows_loaded > 0
QUALIFY row_number() OVER (PARTITION BY path ORDER BY load_run) = 1
UNION ALL SELECT file_name, 0, NULL, NULL FROM loaded_files
