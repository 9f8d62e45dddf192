WITH ${replies},
failures AS (
    SELECT requested_city, fetched_at,
           coalesce(fetched_at > lag(fetched_at) OVER (PARTITION BY requested_city
                   ORDER BY fetched_at) + INTERVAL 30 MINUTE,
                    true) AS starts_burst
    FROM weather_responses ANTI JOIN valid USING (response_id)
),
numbered AS (
    SELECT *, sum(starts_burst::INTEGER) OVER (PARTITION BY requested_city ORDER BY fetched_at) AS burst FROM failures
)
SELECT requested_city, min(fetched_at) AS first_failure_at, max(fetched_at) AS last_failure_at, count(*) AS failures
FROM numbered GROUP BY requested_city, burst HAVING count(*) >= 2
