WITH cells AS (
    SELECT 'shop_orders' AS table_name, *
    FROM (SELECT *, 1 AS weight FROM shop_orders UNION ALL BY NAME SELECT 0 AS weight)
    UNPIVOT INCLUDE NULLS (value FOR column_name IN (COLUMNS(* EXCLUDE (weight))))
    UNION ALL
    SELECT 'shop_customers', *
    FROM (SELECT *, 1 AS weight FROM shop_customers UNION ALL BY NAME SELECT 0 AS weight)
    UNPIVOT INCLUDE NULLS (value FOR column_name IN (COLUMNS(* EXCLUDE (weight))))
),
counted AS (SELECT table_name, column_name, value, sum(weight)::BIGINT AS n FROM cells GROUP BY ALL)
SELECT table_name, column_name, max(n) FILTER (value IS NULL) AS null_count,
       coalesce(sum(n) FILTER (regexp_full_match(value, ' *')), 0)::BIGINT AS blank_count,
       count(value) AS distinct_count,
       max(length(value)) AS max_length, first(value ORDER BY n DESC, value) FILTER (value IS NOT NULL) AS top_value,
       coalesce(max(n) FILTER (value IS NOT NULL), 0) AS top_count
FROM counted GROUP BY ALL
