-- Distinct readings and patients per hour and normalised type.
SELECT CAST(date_trunc('hour', recorded_at) AS TIMESTAMP) AS hour_start, lower(trim(type)) AS observation_type,
       CAST(count(DISTINCT lower(id)) AS BIGINT) AS readings, CAST(count(DISTINCT lower(patient_id)) AS BIGINT) AS patients
FROM observation
GROUP BY 1, 2
