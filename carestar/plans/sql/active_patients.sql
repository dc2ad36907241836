-- Patients whose active flag is true, ids lower-cased.
SELECT lower(id) AS id, identifier, name, gender, birth_date, address, telecom, active, created_at
FROM patient
WHERE active
