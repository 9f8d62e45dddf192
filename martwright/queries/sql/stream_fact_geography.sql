WITH ${purchases}, ${geography}
SELECT * FROM geography
