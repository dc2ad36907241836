-- Patients' mean readings in the 90 days before and after they start a medication.
WITH d AS (
    SELECT DISTINCT lower(id) AS id, lower(patient_id) AS patient_id, lower(trim(type)) AS kind, value, recorded_at
    FROM observation
), v AS (
    SELECT patient_id, kind, recorded_at,
           CASE WHEN kind <> 'blood pressure' AND regexp_full_match(trim(value), '-?[0-9]+(\.[0-9]+)?')
                THEN TRY_CAST(trim(value) AS DOUBLE)
                WHEN kind = 'blood pressure' AND regexp_full_match(replace(value, ' ', ''), '[0-9]+/[0-9]+')
                     AND TRY_CAST(split_part(replace(value, ' ', ''), '/', 2) AS INTEGER) IS NOT NULL
                THEN TRY_CAST(split_part(replace(value, ' ', ''), '/', 1) AS INTEGER) END AS v
    FROM d
), s AS (
    SELECT lower(patient_id) AS patient_id, lower(trim(medication_name)) AS medication_name, min(created_at) AS start
    FROM medication_request WHERE lower(trim(status)) <> 'cancelled' GROUP BY ALL
), each AS (
    SELECT medication_name, kind, patient_id, avg(v) FILTER (recorded_at < start) AS before, avg(v) FILTER (recorded_at >= start) AS after
    FROM s JOIN v USING (patient_id)
    WHERE v > 0 AND v <= 1000 AND recorded_at >= start - INTERVAL 2160 HOUR AND recorded_at < start + INTERVAL 2160 HOUR
    GROUP BY ALL
)
SELECT medication_name, kind AS observation_type, count(*) AS patients, avg(before) AS mean_before, avg(after) AS mean_after
FROM each WHERE before IS NOT NULL AND after IS NOT NULL
GROUP BY ALL
