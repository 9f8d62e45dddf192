WITH ${written_orders},
instants AS (
    SELECT *, timezone(source_zone, written) AS instant
    FROM (SELECT order_purchase_timestamp AS written,
        unnest(['UTC', 'America/Los_Angeles', 'America/Sao_Paulo']) AS source_zone
          FROM written_orders WHERE order_status IN ('shipped', 'approved', 'delivered') AND written IS NOT NULL)
),
-- Of a wall time that occurs twice, DuckDB takes the later instant.
shifted AS (
    SELECT *, timezone('America/Sao_Paulo',
        if(timezone(source_zone, instant - INTERVAL 1 HOUR) = written, instant - INTERVAL 1 HOUR, instant)) AS converted
    FROM instants
)
SELECT source_zone, year(converted) AS order_purchase_year, count(*) AS row_count,
       count(*) FILTER (converted::DATE != written::DATE) AS date_changed,
       count(*) FILTER (year(converted) != year(written)) AS year_changed
FROM shifted GROUP BY ALL
