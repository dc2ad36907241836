-- Practitioner networks by transitive closure over "saw a common patient" pairs.
WITH RECURSIVE seen AS (
    SELECT DISTINCT lower(practitioner_id) AS pr, lower(patient_id) AS pa FROM encounter WHERE practitioner_id IS NOT NULL
), link AS (
    SELECT DISTINCT a.pr AS x, b.pr AS y FROM seen a JOIN seen b ON a.pa = b.pa
), reach AS (
    SELECT x, y FROM link
    UNION
    SELECT r.x, l.y FROM reach r JOIN link l ON l.x = r.y
), net AS (
    SELECT x AS practitioner_id, min(y) AS network_id FROM reach GROUP BY x
)
SELECT practitioner_id, network_id, CAST(count(*) OVER (PARTITION BY network_id) AS BIGINT) AS network_size FROM net
