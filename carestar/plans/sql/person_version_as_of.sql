-- Each person's version in force on 2024-07-01 (greatest key if several).
SELECT person_id, person_key, first_name, last_name, email, department, role_title, person_status
FROM (
    SELECT *, row_number() OVER (PARTITION BY person_id ORDER BY person_key DESC) AS rn
    FROM dim_person WHERE effective_date <= DATE '2024-07-01' AND expiry_date >= DATE '2024-07-01'
) WHERE rn = 1
