-- Patients whose every known time lies before 1 January 2024.
WITH e AS (
    SELECT lower(patient_id) AS id, count(*) AS n, max(greatest(encounter_date, created_at)) AS at FROM encounter GROUP BY ALL
), o AS (
    SELECT lower(patient_id) AS id, count(*) AS n, max(recorded_at) AS at FROM observation GROUP BY ALL
), m AS (
    SELECT lower(patient_id) AS id, count(*) AS n, max(created_at) AS at FROM medication_request GROUP BY ALL
), p AS (
    SELECT lower(id) AS id, max(created_at) AS at FROM patient GROUP BY ALL
)
SELECT p.id AS patient_id, greatest(p.at, e.at, o.at, m.at) AS last_activity_at, coalesce(e.n, 0) AS encounter_count,
       coalesce(o.n, 0) AS observation_count, coalesce(m.n, 0) AS prescription_count
FROM p LEFT JOIN e USING (id) LEFT JOIN o USING (id) LEFT JOIN m USING (id)
WHERE greatest(p.at, e.at, o.at, m.at) < TIMESTAMP '2024-01-01'
