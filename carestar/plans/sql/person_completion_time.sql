-- Completed occurrences per assignee name, department, task title and cadence; means rounded once.
WITH p AS (SELECT * FROM dim_person WHERE is_current), j AS (
    SELECT p.first_name, p.last_name, p.department, t.task_title, t.cadence, o.days_from_assignment AS a,
           o.days_to_complete AS c, o.is_overdue
    FROM fact_task_occurrence o
    JOIN dim_task_definition t ON t.task_definition_key = o.task_definition_key
    JOIN p ON p.person_key = o.assignee_person_key
    WHERE o.status_key = 3
), g AS (
    SELECT first_name, last_name, department, task_title, cadence, count(*) AS n, min(a) AS mn, max(a) AS mx,
           sum(a) AS sa, count(a) AS na, sum(c) AS sc, count(c) AS nc, count(*) FILTER (WHERE is_overdue) AS od
    FROM j GROUP BY first_name, last_name, department, task_title, cadence
)
SELECT concat(first_name, ' ', last_name) AS assignee_name, department, task_title, cadence,
       CAST(n AS BIGINT) AS completed_count, mn AS fastest_days,
       CAST(CASE WHEN na > 0 THEN sign(sa) * ((20 * abs(sa) + na) // (2 * na)) / 10.0 END AS DECIMAL(10,1))
           AS avg_days_from_assignment,
       mx AS slowest_days,
       CAST(CASE WHEN nc > 0 THEN sign(sc) * ((20 * abs(sc) + nc) // (2 * nc)) / 10.0 END AS DECIMAL(10,1))
           AS avg_days_vs_due_date,
       CAST(od AS BIGINT) AS overdue_count
FROM g
