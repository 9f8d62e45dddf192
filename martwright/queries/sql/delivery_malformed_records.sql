WITH ${records}
SELECT table_name, path, file_id, record_number::INTEGER AS record_number,
       if(fields IS NULL, 'broken_quoting', 'wrong_field_count') AS reason, line AS raw_record
FROM all_records
WHERE is_current AND table_name IS NOT NULL AND NOT is_well_formed
