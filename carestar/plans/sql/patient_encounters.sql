-- Visits of the patient with the most readings, compared case-insensitively.
SELECT lower(patient_id) AS patient_id, status, encounter_date
FROM encounter
WHERE lower(patient_id) = (
    SELECT lower(patient_id) FROM observation GROUP BY 1 ORDER BY count(*) DESC, 1 LIMIT 1
)
