WITH ${records}, ${delivered_orders},
shop_orders AS (SELECT * FROM current_orders),
shop_customers AS (SELECT * FROM current_customers),
${purchases}, ${geography}
SELECT * FROM geography
