-- Per patient: visits, distinct readings and prescriptions, first and last visit.
WITH p AS (SELECT DISTINCT lower(id) AS pid FROM patient),
e AS (SELECT lower(patient_id) AS pid, count(*) AS n, min(encounter_date) AS f, max(encounter_date) AS l
      FROM encounter GROUP BY 1),
o AS (SELECT lower(patient_id) AS pid, count(DISTINCT lower(id)) AS n FROM observation GROUP BY 1),
r AS (SELECT lower(patient_id) AS pid, count(DISTINCT lower(id)) AS n FROM medication_request GROUP BY 1)
SELECT p.pid AS patient_id, CAST(coalesce(e.n, 0) AS BIGINT) AS encounter_count,
       CAST(coalesce(o.n, 0) AS BIGINT) AS observation_count, CAST(coalesce(r.n, 0) AS BIGINT) AS prescription_count,
       e.f AS first_encounter_at, e.l AS last_encounter_at
FROM p LEFT JOIN e ON e.pid = p.pid LEFT JOIN o ON o.pid = p.pid LEFT JOIN r ON r.pid = p.pid
