WITH ${records}, ${delivered_orders},
built AS (WITH ${model_counts} SELECT * FROM model_counts),
all_orders AS (SELECT * FROM shop_orders UNION ALL BY NAME SELECT * FROM current_orders),
all_customers AS (SELECT * FROM shop_customers UNION ALL BY NAME SELECT * FROM current_customers),
enlarged AS (
    WITH shop_orders AS (SELECT * FROM all_orders), shop_customers AS (SELECT * FROM all_customers), ${model_counts}
    SELECT * FROM model_counts
)
SELECT model_name, materialized, built.row_count AS rows_built,
       if(materialized = 'view', enlarged.row_count, built.row_count) AS rows_after_append,
       enlarged.row_count AS rows_after_refresh
FROM built JOIN enlarged USING (model_name, materialized)
