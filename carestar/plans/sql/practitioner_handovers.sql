-- Consecutive practitioner-naming visits of a patient with different practitioners, per (from, to) pair.
WITH v AS (
    SELECT lower(patient_id) AS pid, lower(practitioner_id) AS pr,
           lag(lower(practitioner_id)) OVER (PARTITION BY lower(patient_id) ORDER BY encounter_date, lower(id)) AS prev
    FROM encounter WHERE practitioner_id IS NOT NULL AND encounter_date IS NOT NULL
)
SELECT prev AS from_practitioner_id, pr AS to_practitioner_id, CAST(count(*) AS BIGINT) AS handovers,
       CAST(count(DISTINCT pid) AS BIGINT) AS patients
FROM v WHERE prev IS NOT NULL AND prev <> pr
GROUP BY 1, 2
