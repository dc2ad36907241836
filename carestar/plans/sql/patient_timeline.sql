WITH visits AS (
  SELECT DISTINCT lower(id) AS id, lower(patient_id) AS patient_id, lower(practitioner_id) AS practitioner_id, status,
    encounter_date, reason, created_at FROM encounter),
readings AS (
  SELECT DISTINCT lower(id) AS id, lower(patient_id) AS patient_id, lower(encounter_id) AS encounter_id, type, value, unit,
    recorded_at FROM observation),
prescriptions AS (
  SELECT DISTINCT lower(id) AS id, lower(patient_id) AS patient_id, lower(practitioner_id) AS practitioner_id, medication_name,
    dosage, status, created_at FROM medication_request),
events AS MATERIALIZED (
  SELECT *, row_number() OVER () AS event FROM (
    SELECT patient_id, recorded_at AS event_at, 'reading' AS event_type, id AS source_id, encounter_id AS named, type AS title,
      value AS detail FROM readings
    UNION ALL
    SELECT patient_id, created_at, 'prescription', id, NULL, medication_name, dosage FROM prescriptions)),
own AS (SELECT DISTINCT id, patient_id FROM visits),
same_day AS (
  SELECT e.event, v.id AS visit_id FROM events e JOIN visits v ON v.patient_id = e.patient_id
    AND CAST(v.encounter_date AS DATE) = CAST(e.event_at AS DATE) AND v.encounter_date <= e.event_at
  QUALIFY row_number() OVER (PARTITION BY e.event ORDER BY v.encounter_date DESC, v.id DESC) = 1)
SELECT patient_id, encounter_date AS event_at, 'visit' AS event_type, id AS source_id, id AS visit_id, status AS title,
  reason AS detail FROM visits
UNION ALL
SELECT e.patient_id, event_at, event_type, source_id, coalesce(o.id, s.visit_id), title, detail
FROM events e LEFT JOIN own o ON o.id = e.named AND o.patient_id = e.patient_id LEFT JOIN same_day s ON s.event = e.event
