WITH ${replies}
SELECT response_id, 'bad_fields' AS reason,
       coalesce(list(DISTINCT field ORDER BY field) FILTER (is_missing), []) AS missing_fields,
       coalesce(list(DISTINCT field ORDER BY field) FILTER (NOT is_missing), []) AS mistyped_fields
FROM faults GROUP BY response_id
UNION ALL SELECT response_id, 'unreadable', [], [] FROM documents WHERE doc IS NULL
