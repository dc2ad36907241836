-- Per month of first visit: cohort size, retained patients and the rounded percentage.
WITH e AS (
    SELECT lower(patient_id) AS pid, encounter_date AS d FROM encounter WHERE encounter_date IS NOT NULL
), f AS (
    SELECT pid, min(d) AS first_at FROM e GROUP BY pid
), r AS (
    SELECT DISTINCT f.pid
    FROM f JOIN e ON e.pid = f.pid
    WHERE e.d > f.first_at AND e.d <= f.first_at + INTERVAL 6 MONTH
), c AS (
    SELECT strftime(f.first_at, '%Y-%m') AS m, count(*) AS cohort_size, count(r.pid) AS retained
    FROM f LEFT JOIN r ON r.pid = f.pid
    GROUP BY 1
)
SELECT m AS first_encounter_date_month, CAST(cohort_size AS BIGINT) AS cohort_size, CAST(retained AS BIGINT) AS retained,
       CAST(((2000 * retained + cohort_size) // (2 * cohort_size)) / 10.0 AS DECIMAL(5,1)) AS retention_pct
FROM c
