WITH ${records},
counted AS (
    SELECT folder, base_name,
           (SELECT count(*) FROM all_records r WHERE r.file_id = a.file_id AND is_well_formed) AS record_count,
           (SELECT count(*) FROM all_records r WHERE r.file_id = a.file_id AND NOT is_well_formed) AS malformed_count
    FROM arrivals a WHERE is_current
),
expected AS (
    SELECT folder, unnest((SELECT list(base_name) FROM listed)) AS base_name
    FROM (SELECT DISTINCT folder FROM landed_files)
)
SELECT folder, base_name,
       CASE WHEN record_count > 0 THEN 'ok' WHEN record_count = 0 THEN 'empty' ELSE 'missing' END AS status,
       record_count, malformed_count,
       bool_and(coalesce(record_count, 0) > 0) OVER (PARTITION BY folder) AS folder_complete
FROM expected LEFT JOIN counted USING (folder, base_name)
