SELECT CASE WHEN sex IN ('male', 'female') THEN sex END AS sex,
       CASE WHEN regexp_full_match(age, ${plain_number})
           THEN floor(try_cast(age AS DOUBLE) / 10)::BIGINT * 10 END AS age_band,
       count(*) AS passenger_count, count(*) FILTER (survived IN ('0', '1')) AS known_outcomes,
       count(*) FILTER (survived = '1') AS survivors, survivors / nullif(known_outcomes, 0) AS survival_rate
FROM passengers GROUP BY 1, 2
