-- Parsed numbers of each distinct reading.
WITH d AS (
    SELECT DISTINCT lower(id) AS id, lower(patient_id) AS patient_id, lower(trim(type)) AS observation_type,
           value, recorded_at
    FROM observation
), b AS (
    SELECT *,
           CASE WHEN observation_type = 'blood pressure' AND regexp_full_match(replace(value, ' ', ''), '[0-9]+/[0-9]+')
                THEN TRY_CAST(split_part(replace(value, ' ', ''), '/', 1) AS INTEGER) END AS hi,
           CASE WHEN observation_type = 'blood pressure' AND regexp_full_match(replace(value, ' ', ''), '[0-9]+/[0-9]+')
                THEN TRY_CAST(split_part(replace(value, ' ', ''), '/', 2) AS INTEGER) END AS lo
    FROM d
), p AS (
    SELECT *,
           CASE WHEN hi IS NOT NULL AND lo IS NOT NULL THEN hi END AS systolic,
           CASE WHEN hi IS NOT NULL AND lo IS NOT NULL THEN lo END AS diastolic,
           CASE WHEN observation_type <> 'blood pressure' AND regexp_full_match(trim(value), '-?[0-9]+(\.[0-9]+)?')
                THEN TRY_CAST(trim(value) AS DOUBLE) END AS numeric_value
    FROM b
)
SELECT id, patient_id, observation_type, systolic, diastolic, numeric_value,
       CASE WHEN observation_type = 'blood pressure' THEN systolic IS NOT NULL AND diastolic IS NOT NULL
            ELSE numeric_value IS NOT NULL END AS parsed,
       recorded_at
FROM p
