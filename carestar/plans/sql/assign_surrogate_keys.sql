-- Distinct person changes numbered densely after the largest stored key.
SELECT (SELECT coalesce(max(person_key), 0) FROM dim_person)
           + row_number() OVER (ORDER BY person_id NULLS FIRST, effective_date NULLS FIRST, department NULLS FIRST,
                                         role_title NULLS FIRST, email NULLS FIRST, first_name NULLS FIRST,
                                         last_name NULLS FIRST, person_status NULLS FIRST) AS person_key,
       person_id, effective_date, first_name, last_name, email, department, role_title, person_status
FROM (SELECT DISTINCT * FROM person_change)
