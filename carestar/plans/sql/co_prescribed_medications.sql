-- Pairs of medications that a patient got at most 30 days apart.
WITH r AS (
    SELECT DISTINCT lower(patient_id) AS patient_id, lower(trim(medication_name)) AS m, created_at
    FROM medication_request WHERE lower(trim(status)) <> 'cancelled'
), n AS (
    SELECT m, count(DISTINCT patient_id) AS takers FROM r GROUP BY m
), p AS (
    SELECT a.m AS medication_a, b.m AS medication_b, count(DISTINCT a.patient_id) AS patients
    FROM r a JOIN r b ON a.patient_id = b.patient_id AND a.m < b.m
         AND b.created_at BETWEEN a.created_at - INTERVAL 720 HOUR AND a.created_at + INTERVAL 720 HOUR
    GROUP BY ALL
)
SELECT medication_a, medication_b, patients, patients / na.takers AS share_a, patients / nb.takers AS share_b
FROM p JOIN n na ON na.m = medication_a JOIN n nb ON nb.m = medication_b
