WITH p AS (SELECT * REPLACE (lower(id) AS id) FROM patient),
merged AS (
  SELECT identifier, first(id ORDER BY created_at, id) AS id, first(name ORDER BY created_at, id) FILTER (WHERE name IS NOT NULL) AS name,
    first(gender ORDER BY created_at, id) FILTER (WHERE gender IS NOT NULL) AS gender,
    first(birth_date ORDER BY created_at, id) FILTER (WHERE birth_date IS NOT NULL) AS birth_date,
    first(address ORDER BY created_at, id) FILTER (WHERE address IS NOT NULL) AS address,
    first(telecom ORDER BY created_at, id) FILTER (WHERE telecom IS NOT NULL) AS telecom,
    first(active ORDER BY created_at, id) FILTER (WHERE active IS NOT NULL) AS active,
    min(created_at) AS created_at, count(*) AS merged_records
  FROM p GROUP BY identifier),
ids AS (SELECT p.id AS old_id, m.id FROM p JOIN merged m ON m.identifier = p.identifier),
e AS (SELECT i.id, count(*) AS n FROM encounter x JOIN ids i ON i.old_id = lower(x.patient_id) GROUP BY i.id),
o AS (SELECT i.id, count(DISTINCT lower(x.id)) AS n FROM observation x JOIN ids i ON i.old_id = lower(x.patient_id) GROUP BY i.id),
r AS (SELECT i.id, count(DISTINCT lower(x.id)) AS n FROM medication_request x JOIN ids i ON i.old_id = lower(x.patient_id) GROUP BY i.id)
SELECT m.id, identifier, name, gender, birth_date, address, telecom, active, created_at, merged_records,
  coalesce(e.n, 0) AS encounter_count, coalesce(o.n, 0) AS observation_count, coalesce(r.n, 0) AS prescription_count
FROM merged m LEFT JOIN e ON e.id = m.id LEFT JOIN o ON o.id = m.id LEFT JOIN r ON r.id = m.id
