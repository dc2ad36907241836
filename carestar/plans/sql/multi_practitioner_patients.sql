-- Patients seen by two or more distinct non-NULL practitioners.
SELECT lower(patient_id) AS patient_id
FROM encounter
WHERE practitioner_id IS NOT NULL
GROUP BY 1
HAVING count(DISTINCT lower(practitioner_id)) >= 2
