typed_passengers AS (
    SELECT * REPLACE (
        CASE WHEN name NOT IN ${missing_markers} THEN name END AS name,
        CASE WHEN sex IN ('male', 'female') THEN sex END AS sex,
        CASE WHEN regexp_full_match(age, ${plain_number}) THEN try_cast(age AS FLOAT) END AS age,
        CASE survived WHEN '0' THEN 0 WHEN '1' THEN 1 END AS survived)
    FROM passengers
)
