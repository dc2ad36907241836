-- Visits per visiting patient, truncated to an integer.
SELECT CAST(count(*) // NULLIF(count(DISTINCT lower(patient_id)), 0) AS BIGINT) AS average_num_encounter
FROM encounter
