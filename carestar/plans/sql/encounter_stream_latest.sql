-- Final per-patient table of the stream: the newest visit per patient, NULL dates last, ties to the greatest id.
SELECT patient_id, encounter_date, status
FROM (
    SELECT lower(patient_id) AS patient_id, encounter_date, status,
           row_number() OVER (PARTITION BY lower(patient_id)
                              ORDER BY encounter_date DESC NULLS LAST, lower(id) DESC, status DESC NULLS LAST) AS rn
    FROM encounter
)
WHERE rn = 1
