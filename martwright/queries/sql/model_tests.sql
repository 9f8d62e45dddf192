WITH ${purchases}, ${geography},
results AS (
    SELECT 'not_null_order_purchase_year' AS test_name, 'warn' AS severity,
           count(*) - count(order_purchase_year) AS failures
    FROM geography
    UNION ALL SELECT 'not_null_order_status', 'warn', count(*) - count(order_status) FROM geography
    UNION ALL SELECT 'not_null_customer_city', 'warn', count(*) - count(customer_city) FROM geography
    UNION ALL SELECT 'not_null_customer_state', 'warn', count(*) - count(customer_state) FROM geography
    UNION ALL SELECT 'cnt_distinct_order_non_negative', 'error', count(*) FROM geography WHERE cnt_distinct_order < 0
    UNION ALL SELECT 'cnt_distinct_customer_non_negative', 'error', count(*)
    FROM geography WHERE cnt_distinct_customer < 0
)
SELECT *, CASE WHEN failures = 0 THEN 'pass' WHEN severity = 'warn' THEN 'warn' ELSE 'fail' END AS status FROM results
