WITH ${records},
copies AS (
    SELECT file_id, record, count(*) AS copies
    FROM (SELECT file_id,
        coalesce(list([column_name, value] ORDER BY column_name) FILTER (value IS NOT NULL), []) AS record
          FROM cells GROUP BY file_id, record_number)
    GROUP BY ALL
),
pairs AS (
    SELECT new.file_id, new.previous_file_id, new.content = old.content AS same_bytes,
           (SELECT coalesce(sum(least(a.copies, b.copies)), 0) FROM copies a JOIN copies b USING (record)
            WHERE a.file_id = new.file_id AND b.file_id = old.file_id)::BIGINT AS shared
    FROM arrivals new JOIN arrivals old ON new.previous_file_id = old.file_id WHERE new.table_name IS NOT NULL
)
SELECT file_id, previous_file_id, same_bytes,
       (SELECT count(*) FROM records WHERE records.file_id = pairs.file_id) - shared AS records_added,
       (SELECT count(*) FROM records WHERE records.file_id = pairs.previous_file_id) - shared AS records_removed
FROM pairs
