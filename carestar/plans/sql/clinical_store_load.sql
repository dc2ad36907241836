WITH p0 AS (SELECT DISTINCT * REPLACE (lower(id) AS id) FROM patient),
p1 AS (
  SELECT *, CASE WHEN id IS NULL OR identifier IS NULL OR name IS NULL THEN 'not_null'
    WHEN greatest(length(identifier), length(name), length(telecom)) > 255 OR length(gender) > 10 THEN 'length'
    WHEN count(*) OVER (PARTITION BY id) > 1 THEN 'unique' END AS own FROM p0),
p AS (
  SELECT id, CASE WHEN own IS NOT NULL THEN own
    WHEN row_number() OVER (PARTITION BY own, identifier ORDER BY created_at, id) > 1 THEN 'unique' END AS rule FROM p1),
d0 AS (SELECT DISTINCT * REPLACE (lower(id) AS id) FROM practitioner),
d1 AS (
  SELECT *, CASE WHEN id IS NULL OR identifier IS NULL OR name IS NULL THEN 'not_null'
    WHEN greatest(length(identifier), length(name), length(specialty), length(telecom)) > 255 THEN 'length'
    WHEN count(*) OVER (PARTITION BY id) > 1 THEN 'unique' END AS own FROM d0),
d AS (
  SELECT id, CASE WHEN own IS NOT NULL THEN own
    WHEN row_number() OVER (PARTITION BY own, identifier ORDER BY created_at, id) > 1 THEN 'unique' END AS rule FROM d1),
e0 AS (
  SELECT DISTINCT * REPLACE (lower(id) AS id, lower(patient_id) AS patient_id, lower(practitioner_id) AS practitioner_id)
  FROM encounter),
e AS (
  SELECT id, CASE WHEN id IS NULL OR patient_id IS NULL OR status IS NULL THEN 'not_null' WHEN length(status) > 50 THEN 'length'
    WHEN count(*) OVER (PARTITION BY id) > 1 THEN 'unique'
    WHEN patient_id NOT IN (SELECT id FROM p WHERE rule IS NULL) OR practitioner_id NOT IN (SELECT id FROM d WHERE rule IS NULL)
      THEN 'foreign_key' END AS rule FROM e0),
o0 AS (
  SELECT DISTINCT * REPLACE (lower(id) AS id, lower(patient_id) AS patient_id, lower(encounter_id) AS encounter_id)
  FROM observation),
o AS (
  SELECT id, CASE WHEN id IS NULL OR patient_id IS NULL OR type IS NULL OR value IS NULL THEN 'not_null'
    WHEN greatest(length(type), length(value)) > 255 OR length(unit) > 50 THEN 'length'
    WHEN count(*) OVER (PARTITION BY id) > 1 THEN 'unique'
    WHEN patient_id NOT IN (SELECT id FROM p WHERE rule IS NULL) OR encounter_id NOT IN (SELECT id FROM e WHERE rule IS NULL)
      THEN 'foreign_key' END AS rule FROM o0),
m0 AS (
  SELECT DISTINCT * REPLACE (lower(id) AS id, lower(patient_id) AS patient_id, lower(practitioner_id) AS practitioner_id)
  FROM medication_request),
m AS (
  SELECT id, CASE WHEN id IS NULL OR patient_id IS NULL OR practitioner_id IS NULL OR medication_name IS NULL OR status IS NULL
      THEN 'not_null'
    WHEN greatest(length(medication_name), length(dosage)) > 255 OR length(status) > 50 THEN 'length'
    WHEN count(*) OVER (PARTITION BY id) > 1 THEN 'unique'
    WHEN patient_id NOT IN (SELECT id FROM p WHERE rule IS NULL) OR practitioner_id NOT IN (SELECT id FROM d WHERE rule IS NULL)
      THEN 'foreign_key' END AS rule FROM m0)
SELECT 'patient' AS table_name, id AS row_key, rule FROM p WHERE rule IS NOT NULL
UNION ALL SELECT 'practitioner', id, rule FROM d WHERE rule IS NOT NULL
UNION ALL SELECT 'encounter', id, rule FROM e WHERE rule IS NOT NULL
UNION ALL SELECT 'observation', id, rule FROM o WHERE rule IS NOT NULL
UNION ALL SELECT 'medication_request', id, rule FROM m WHERE rule IS NOT NULL
