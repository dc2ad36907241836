WITH v AS MATERIALIZED (
  SELECT lower(patient_id) AS patient_id, lower(practitioner_id) AS practitioner_id, encounter_date,
    lower(regexp_replace(status, '^\s+|\s+$', '', 'g')) AS status, created_at, row_number() OVER () AS visit
  FROM encounter WHERE encounter_date IS NOT NULL),
unplanned AS (
  SELECT patient_id, encounter_date FROM v
  WHERE status IN ('finished', 'in-progress') AND CAST(created_at AS DATE) >= CAST(encounter_date AS DATE)),
back AS (
  SELECT DISTINCT v.visit FROM v JOIN unplanned u ON u.patient_id = v.patient_id AND u.encounter_date > v.encounter_date
    AND u.encounter_date <= v.encounter_date + INTERVAL 720 HOUR WHERE v.status = 'finished')
SELECT practitioner_id, strftime(encounter_date, '%Y-%m') AS month, count(*) AS finished_visits, count(b.visit) AS readmitted,
  CAST(floor(count(b.visit) * 1000.0 / count(*) + 0.5) / 10 AS DECIMAL(5, 1)) AS readmission_pct
FROM v LEFT JOIN back b ON b.visit = v.visit WHERE v.status = 'finished' GROUP BY 1, 2
