WITH ${records}, ${delivered_orders},
all_orders AS (SELECT * FROM shop_orders UNION ALL SELECT * FROM current_orders),
all_customers AS (SELECT * FROM shop_customers UNION ALL SELECT * FROM current_customers)
SELECT * FROM (
    WITH shop_orders AS (SELECT * FROM all_orders), shop_customers AS (SELECT * FROM all_customers), ${purchases},
    ${geography}
    SELECT * FROM geography
)
