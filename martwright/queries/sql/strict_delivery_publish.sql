WITH ${records},
files AS (SELECT file_id, folder FROM arrivals WHERE is_current AND table_name IN ('SHOP_ORDERS', 'SHOP_CUSTOMERS')),
checked AS (
    SELECT folder,
           file_id NOT IN (SELECT file_id FROM records) AS is_empty,
           file_id IN (SELECT file_id FROM all_records WHERE NOT is_well_formed) AS is_malformed,
           (SELECT count(*) FROM cells c
            WHERE c.file_id = f.file_id AND c.table_name = 'SHOP_ORDERS'
              AND column_name IN ('ORDER_PURCHASE_TIMESTAMP', 'ORDER_APPROVED_AT', 'ORDER_DELIVERED_CARRIER_DATE',
                                  'ORDER_DELIVERED_CUSTOMER_DATE', 'ORDER_ESTIMATED_DELIVERY_DATE')
              AND (value < '0001' OR NOT regexp_full_match(value, '\d{4}-\d\d-\d\d ([01]\d|2[0-3]):[0-5]\d:[0-5]\d')
                   OR value IS NOT NULL AND try_cast(value AS TIMESTAMP) IS NULL)) AS bad_times,
           (SELECT count(*) FROM cells c
            WHERE c.file_id = f.file_id AND c.table_name = 'SHOP_CUSTOMERS' AND column_name = 'CUSTOMER_ZIP_CODE_PREFIX'
              AND NOT regexp_full_match(value, '[0-9]{1,9}')) AS bad_zips
    FROM files f
),
outcomes AS (
    SELECT folder,
           CASE WHEN count(is_empty) < 2 THEN 'missing_file' WHEN bool_or(is_empty) THEN 'empty_file'
                WHEN bool_or(is_malformed) THEN 'malformed_record' WHEN sum(bad_times) > 0 THEN 'bad_time'
                WHEN sum(bad_zips) > 0 THEN 'bad_zip' ELSE 'published' END AS outcome,
           coalesce(sum(bad_times), 0)::BIGINT AS bad_times, coalesce(sum(bad_zips), 0)::BIGINT AS bad_zips
    FROM (SELECT DISTINCT folder FROM landed_files) LEFT JOIN checked USING (folder)
    GROUP BY folder
),
published AS MATERIALIZED (
    SELECT folder, table_name = 'SHOP_ORDERS' AS is_order, fields[list_position(header, 'CUSTOMER_ID')] AS customer_id,
           fields[list_position(header, 'ORDER_STATUS')] AS order_status
    FROM records JOIN outcomes USING (folder) WHERE outcome = 'published' AND file_id IN (SELECT file_id FROM files)
)
SELECT *, (SELECT count(*) FROM published p WHERE p.folder = o.folder AND is_order) AS order_rows,
       (SELECT count(*) FROM published p WHERE p.folder = o.folder AND NOT is_order) AS customer_rows,
       (SELECT count(*) FROM published p JOIN published c USING (customer_id)
        WHERE p.folder = o.folder AND p.is_order AND NOT c.is_order
          AND p.order_status IN ('shipped', 'approved', 'delivered')) AS joined_rows
FROM outcomes o
