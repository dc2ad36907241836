-- Times at which a patient's early-warning score reaches 5 and did not at the time before.
WITH d AS (
    SELECT DISTINCT lower(id) AS id, lower(patient_id) AS patient_id, lower(trim(type)) AS kind, value, recorded_at
    FROM observation
), v AS (
    SELECT id, patient_id, kind, recorded_at,
           CASE WHEN kind <> 'blood pressure' AND regexp_full_match(trim(value), '-?[0-9]+(\.[0-9]+)?')
                THEN TRY_CAST(trim(value) AS DOUBLE)
                WHEN kind = 'blood pressure' AND regexp_full_match(replace(value, ' ', ''), '[0-9]+/[0-9]+')
                     AND TRY_CAST(split_part(replace(value, ' ', ''), '/', 2) AS INTEGER) IS NOT NULL
                THEN TRY_CAST(split_part(replace(value, ' ', ''), '/', 1) AS INTEGER) END AS v
    FROM d
), p AS (
    SELECT *, CASE kind
        WHEN 'respiratory rate' THEN CASE WHEN v <= 8 THEN 3 WHEN v <= 11 THEN 1 WHEN v <= 20 THEN 0 WHEN v <= 24 THEN 2 ELSE 3 END
        WHEN 'oxygen saturation' THEN CASE WHEN v <= 91 THEN 3 WHEN v <= 93 THEN 2 WHEN v <= 95 THEN 1 ELSE 0 END
        WHEN 'blood pressure' THEN CASE WHEN v <= 90 THEN 3 WHEN v <= 100 THEN 2 WHEN v <= 110 THEN 1 WHEN v <= 219 THEN 0 ELSE 3 END
        WHEN 'heart rate' THEN CASE WHEN v <= 40 THEN 3 WHEN v <= 50 THEN 1 WHEN v <= 90 THEN 0 WHEN v <= 110 THEN 1 WHEN v <= 130 THEN 2 ELSE 3 END
        WHEN 'temperature' THEN CASE WHEN v <= 35 THEN 3 WHEN v <= 36 THEN 1 WHEN v <= 38 THEN 0 WHEN v <= 39 THEN 1 ELSE 2 END
        END AS points
    FROM v WHERE v > 0 AND v <= 1000
), latest AS (
    SELECT t.patient_id, t.recorded_at, p.kind, arg_max(p.points, (p.recorded_at, p.id)) AS points
    FROM (SELECT DISTINCT patient_id, recorded_at FROM p WHERE points IS NOT NULL) t
    JOIN p ON p.patient_id = t.patient_id AND p.points IS NOT NULL
          AND p.recorded_at BETWEEN t.recorded_at - INTERVAL 24 HOUR AND t.recorded_at
    GROUP BY ALL
), scored AS (
    SELECT patient_id, recorded_at, sum(points)::INTEGER AS score FROM latest GROUP BY ALL
)
SELECT patient_id, recorded_at AS alert_at, score
FROM scored
QUALIFY score >= 5 AND coalesce(lag(score) OVER (PARTITION BY patient_id ORDER BY recorded_at), 0) < 5
