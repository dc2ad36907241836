-- Newest reading per patient and normalised type; ties to the greatest id.
SELECT patient_id, observation_type, id, value, unit, recorded_at
FROM (
    SELECT lower(patient_id) AS patient_id, lower(trim(type)) AS observation_type, lower(id) AS id, value, unit,
           recorded_at,
           row_number() OVER (PARTITION BY lower(patient_id), lower(trim(type))
                              ORDER BY recorded_at DESC NULLS LAST, lower(id) DESC, value DESC NULLS LAST,
                                       unit DESC NULLS LAST) AS rn
    FROM observation
)
WHERE rn = 1
