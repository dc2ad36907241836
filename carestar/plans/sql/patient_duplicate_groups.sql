-- Patients linked by a shared identifier or normalised contact, closed transitively.
WITH RECURSIVE p AS (
    SELECT DISTINCT lower(id) AS id, identifier, lower(trim(telecom)) AS tel FROM patient
), link AS (
    SELECT DISTINCT a.id AS x, b.id AS y FROM p a JOIN p b ON a.identifier = b.identifier
    UNION
    SELECT DISTINCT a.id, b.id FROM p a JOIN p b ON a.tel = b.tel AND a.tel <> ''
), reach AS (
    SELECT x, y FROM link
    UNION
    SELECT r.x, l.y FROM reach r JOIN link l ON l.x = r.y
), g AS (
    SELECT x AS patient_id, min(y) AS group_id FROM reach GROUP BY x
)
SELECT patient_id, group_id, size AS group_size FROM (
    SELECT patient_id, group_id, CAST(count(*) OVER (PARTITION BY group_id) AS BIGINT) AS size FROM g
) WHERE size >= 2
