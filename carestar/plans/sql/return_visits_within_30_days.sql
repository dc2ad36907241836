-- Visits whose patient's next later visit comes within 30 days.
WITH e AS (
    SELECT lower(id) AS id, lower(patient_id) AS pid, encounter_date AS d FROM encounter WHERE encounter_date IS NOT NULL
), t AS (
    SELECT DISTINCT pid, d FROM e
), n AS (
    SELECT pid, d, lead(d) OVER (PARTITION BY pid ORDER BY d) AS nd FROM t
)
SELECT e.id, e.pid AS patient_id, e.d AS encounter_date, n.nd AS next_encounter_date
FROM e JOIN n ON n.pid = e.pid AND n.d = e.d
WHERE n.nd <= e.d + INTERVAL 30 DAY
