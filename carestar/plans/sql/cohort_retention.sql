-- Per month of first visit, patients with another visit in (first, first + 6 months].
WITH e AS (
    SELECT lower(patient_id) AS pid, encounter_date AS d FROM encounter WHERE encounter_date IS NOT NULL
), f AS (
    SELECT pid, min(d) AS first_at FROM e GROUP BY pid
), r AS (
    SELECT DISTINCT f.pid, strftime(f.first_at, '%Y-%m') AS m
    FROM f JOIN e ON e.pid = f.pid
    WHERE e.d > f.first_at AND e.d <= f.first_at + INTERVAL 6 MONTH
)
SELECT m AS first_encounter_date_month, CAST(count(*) AS BIGINT) AS continuous_visitor_patients
FROM r
GROUP BY m
