-- Progress per task definition: join every task to its occurrences, then group.
WITH g AS (
    SELECT t.task_code, t.task_title, t.cadence, t.priority, t.max_occurrences,
           count(o.occurrence_key) AS total,
           count(*) FILTER (WHERE o.status_key = 3) AS done,
           count(*) FILTER (WHERE o.status_key = 2) AS prog,
           count(*) FILTER (WHERE o.status_key = 1) AS todo,
           count(*) FILTER (WHERE o.is_overdue) AS od,
           sum(o.days_from_assignment) AS s, count(o.days_from_assignment) AS n
    FROM dim_task_definition t
    LEFT JOIN fact_task_occurrence o ON o.task_definition_key = t.task_definition_key
    GROUP BY t.task_code, t.task_title, t.cadence, t.priority, t.max_occurrences
)
SELECT task_code, task_title, cadence, priority, max_occurrences, CAST(total AS BIGINT) AS total_occurrences,
       CAST(done AS BIGINT) AS completed, CAST(prog AS BIGINT) AS in_progress, CAST(todo AS BIGINT) AS not_started,
       CAST(CASE WHEN total > 0 THEN ((2000 * done + total) // (2 * total)) / 10.0 END AS DECIMAL(5,1)) AS pct_complete,
       CAST(od AS BIGINT) AS overdue_count,
       CAST(CASE WHEN n > 0 THEN sign(s) * ((20 * abs(s) + n) // (2 * n)) / 10.0 END AS DECIMAL(10,1))
           AS avg_days_to_complete
FROM g
