WITH ${purchases}, ${geography}
SELECT * FROM geography ORDER BY ALL NULLS LAST
