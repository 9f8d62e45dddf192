WITH ${records},
paths AS (
    SELECT table_name, path, load_timestamp, file_name IS NULL AS is_new, max(arrived_at) AS arrived_at,
           bool_or(is_current AND file_id IN (SELECT file_id FROM records)) AS has_records,
           min(arrived_at) FILTER (file_id IN (SELECT file_id FROM records)) AS since
    FROM arrivals LEFT JOIN loaded_files ON path = file_name
    GROUP BY ALL
),
activity AS (
    SELECT table_name, max(arrived_at) AS last_arrival_at, max(load_timestamp) AS last_load_at,
           count(*) FILTER (is_new AND has_records) AS paths_not_loaded,
           count(*) FILTER (is_new AND NOT has_records) AS empty_paths,
           min(since) FILTER (is_new AND has_records) AS waiting_since
    FROM listed LEFT JOIN paths USING (table_name)
    GROUP BY ALL
)
SELECT *, CASE WHEN (last_arrival_at + INTERVAL 7 DAY >= '2020-06-01') IS NOT TRUE THEN 'silent'
               WHEN waiting_since + INTERVAL 7 DAY < '2020-06-01' THEN 'behind'
               ELSE 'fresh' END AS status
FROM activity
