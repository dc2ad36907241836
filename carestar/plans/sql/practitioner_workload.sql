-- Per practitioner: visits, distinct patients and distinct prescriptions.
WITH p AS (SELECT DISTINCT lower(id) AS prid FROM practitioner),
e AS (SELECT lower(practitioner_id) AS prid, count(*) AS n, count(DISTINCT lower(patient_id)) AS k
      FROM encounter WHERE practitioner_id IS NOT NULL GROUP BY 1),
r AS (SELECT lower(practitioner_id) AS prid, count(DISTINCT lower(id)) AS n
      FROM medication_request WHERE practitioner_id IS NOT NULL GROUP BY 1)
SELECT p.prid AS practitioner_id, CAST(coalesce(e.n, 0) AS BIGINT) AS encounter_count,
       CAST(coalesce(e.k, 0) AS BIGINT) AS distinct_patients, CAST(coalesce(r.n, 0) AS BIGINT) AS prescription_count
FROM p LEFT JOIN e ON e.prid = p.prid LEFT JOIN r ON r.prid = p.prid
