WITH ${arrivals}
SELECT path, count(*) AS arrivals, table_name,
       CASE WHEN ends_with(base_name, '.csv') THEN upper(base_name[:-5]) END AS stem_table_name,
       CASE WHEN table_name IS NULL THEN 'ignore' WHEN file_name IS NULL THEN 'load' ELSE 'skip' END AS action,
       load_timestamp
FROM arrivals LEFT JOIN loaded_files ON path = file_name GROUP BY ALL
