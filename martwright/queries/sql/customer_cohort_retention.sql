WITH ${purchases},
active AS (
    SELECT DISTINCT customer_unique_id, date_trunc('month', order_purchase_date)::DATE AS active_month FROM purchases
    WHERE customer_unique_id IS NOT NULL AND order_purchase_date IS NOT NULL
),
cohorts AS (SELECT customer_unique_id, min(active_month) AS cohort_month FROM active GROUP BY ALL),
sizes AS (SELECT cohort_month, count(*) AS cohort_size FROM cohorts GROUP BY ALL)
SELECT cohort_month, date_diff('month', cohort_month, active_month)::INTEGER AS months_since,
       count(*) AS active_customers,
       cohort_size, count(*) / cohort_size AS retention
FROM active JOIN cohorts USING (customer_unique_id) JOIN sizes USING (cohort_month) GROUP BY 1, 2, cohort_size
