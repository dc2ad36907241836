-- Sessions of distinct readings per patient, split by gaps over 30 minutes.
WITH d AS (
    SELECT DISTINCT lower(id) AS id, lower(patient_id) AS pid, recorded_at AS t FROM observation
), g AS (
    SELECT pid, t,
           CASE WHEN lag(t) OVER (PARTITION BY pid ORDER BY t) IS NULL
                  OR t - lag(t) OVER (PARTITION BY pid ORDER BY t) > INTERVAL 30 MINUTE THEN 1 ELSE 0 END AS nw
    FROM d
), s AS (
    SELECT pid, t, sum(nw) OVER (PARTITION BY pid ORDER BY t ROWS UNBOUNDED PRECEDING) AS sid FROM g
)
SELECT pid AS patient_id, min(t) AS session_start, max(t) AS session_end, CAST(count(*) AS BIGINT) AS readings
FROM s
GROUP BY pid, sid
