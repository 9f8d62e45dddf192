WITH ${records}
SELECT file_id, path[:-5] || '_utf8.csv' AS output_path, octet_length(content) AS bytes_in, strlen(text) AS bytes_out,
       sha256(text) AS sha256, try(decode(content)) IS NOT NULL AND strlen(text) > octet_length(content) AS was_utf8
FROM arrivals JOIN file_texts USING (file_id) WHERE is_current AND table_name IS NOT NULL
