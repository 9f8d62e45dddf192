WITH ${records},
passengers AS (
    SELECT file_id, fields[list_position(header, 'NAME')] AS name, fields[list_position(header, 'SEX')] AS sex,
           fields[list_position(header, 'AGE')] AS age, fields[list_position(header, 'SURVIVED')] AS survived
    FROM records WHERE base_name = 'passengers.csv' AND is_current
        AND list_has_all(header, ['NAME', 'SEX', 'AGE', 'SURVIVED'])
),
${typed_passengers}
SELECT * FROM typed_passengers
