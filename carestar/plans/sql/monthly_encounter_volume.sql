-- Visits and distinct patients per month and trimmed, lower-cased status.
SELECT strftime(encounter_date, '%Y-%m') AS month, lower(trim(status)) AS status,
       CAST(count(*) AS BIGINT) AS encounters, CAST(count(DISTINCT lower(patient_id)) AS BIGINT) AS patients
FROM encounter
WHERE encounter_date IS NOT NULL
GROUP BY 1, 2
