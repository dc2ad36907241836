WITH done AS (
  SELECT p.person_id, o.occurrence_key, CAST(try_strptime(CAST(due_date_key AS VARCHAR), '%Y%m%d') AS DATE) AS due,
    CAST(try_strptime(CAST(completed_date_key AS VARCHAR), '%Y%m%d') AS DATE) AS completed_on
  FROM fact_task_occurrence o JOIN dim_person p ON p.person_key = o.assignee_person_key WHERE o.status_key = 3),
ordered AS (
  SELECT *, completed_on > due AS late,
    sum(CASE WHEN completed_on > due THEN 0 ELSE 1 END) OVER (PARTITION BY person_id ORDER BY due, occurrence_key) AS run
  FROM done WHERE due IS NOT NULL AND completed_on IS NOT NULL),
runs AS (
  SELECT person_id, run, count(*) AS length, min(due) AS streak_start, max(due) AS streak_end
  FROM ordered WHERE late GROUP BY person_id, run),
longest AS (SELECT * FROM runs QUALIFY row_number() OVER (PARTITION BY person_id ORDER BY length DESC, run) = 1),
people AS (SELECT person_id, count(*) AS completed FROM ordered GROUP BY person_id)
SELECT p.person_id, p.completed, coalesce(l.length, 0) AS longest_streak, streak_start, streak_end
FROM people p LEFT JOIN longest l ON l.person_id = p.person_id
