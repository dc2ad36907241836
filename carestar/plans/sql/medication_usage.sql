-- Per normalised medication name, over one copy per prescription id.
WITH d AS (
    SELECT * FROM (
        SELECT lower(id) AS id, lower(patient_id) AS pid, lower(practitioner_id) AS prid, medication_name, status,
               row_number() OVER (PARTITION BY lower(id)
                                  ORDER BY created_at DESC NULLS LAST, medication_name DESC NULLS LAST,
                                           lower(patient_id) DESC NULLS LAST, lower(practitioner_id) DESC NULLS LAST,
                                           status DESC NULLS LAST, dosage DESC NULLS LAST) AS rn
        FROM medication_request
    ) WHERE rn = 1
)
SELECT lower(trim(medication_name)) AS medication_name, CAST(count(*) AS BIGINT) AS prescriptions,
       CAST(count(DISTINCT pid) AS BIGINT) AS patients, CAST(count(DISTINCT prid) AS BIGINT) AS prescribers,
       CAST(count(*) FILTER (WHERE lower(trim(status)) = 'active') AS BIGINT) AS active
FROM d
GROUP BY 1
