-- Consecutive prescriptions (one copy per id) of a patient naming different medications, per (from, to) pair.
WITH d AS (
    SELECT * FROM (
        SELECT lower(id) AS id, lower(patient_id) AS pid, lower(trim(medication_name)) AS med, created_at,
               row_number() OVER (PARTITION BY lower(id)
                                  ORDER BY created_at DESC NULLS LAST, medication_name DESC NULLS LAST,
                                           lower(patient_id) DESC NULLS LAST, lower(practitioner_id) DESC NULLS LAST,
                                           status DESC NULLS LAST, dosage DESC NULLS LAST) AS rn
        FROM medication_request
    ) WHERE rn = 1 AND created_at IS NOT NULL
), s AS (
    SELECT pid, med, lag(med) OVER (PARTITION BY pid ORDER BY created_at, id) AS prev FROM d
)
SELECT prev AS from_medication, med AS to_medication, CAST(count(*) AS BIGINT) AS switches,
       CAST(count(DISTINCT pid) AS BIGINT) AS patients
FROM s WHERE prev IS NOT NULL AND prev <> med
GROUP BY 1, 2
