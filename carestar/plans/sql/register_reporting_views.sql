-- Row count of each of the four reporting views.
SELECT 'occurrence_detail' AS view_name, CAST(count(*) AS BIGINT) AS row_count FROM (
WITH cal AS (
    SELECT CAST(strftime(d, '%Y%m%d') AS INTEGER) AS date_key, CAST(d AS DATE) AS full_date
    FROM generate_series(TIMESTAMP '2022-01-01', TIMESTAMP '2027-12-31', INTERVAL 1 DAY) AS g(d)
), p AS (
    SELECT * FROM dim_person WHERE is_current
)
SELECT t.task_code, t.task_title, t.cadence, t.priority, o.occurrence_index, o.occurrence_id,
       concat(coalesce(p.first_name, ''), ' ', coalesce(p.last_name, '')) AS assignee_name, p.department, p.role_title,
       ca.full_date AS assigned_date, cd.full_date AS due_date, cc.full_date AS completed_date,
       CASE o.status_key WHEN 1 THEN 'Not Started' WHEN 2 THEN 'In Progress' WHEN 3 THEN 'Completed' END AS current_status,
       o.status_key = 3 AS is_terminal, o.days_from_assignment, o.days_to_complete, o.is_overdue
FROM fact_task_occurrence o
JOIN dim_task_definition t ON t.task_definition_key = o.task_definition_key
LEFT JOIN p ON p.person_key = o.assignee_person_key
LEFT JOIN cal ca ON ca.date_key = o.assigned_date_key
LEFT JOIN cal cd ON cd.date_key = o.due_date_key
LEFT JOIN cal cc ON cc.date_key = o.completed_date_key
WHERE o.status_key IN (1, 2, 3)
)
UNION ALL
SELECT 'person_completion_time' AS view_name, CAST(count(*) AS BIGINT) AS row_count FROM (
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
)
UNION ALL
SELECT 'task_summary' AS view_name, CAST(count(*) AS BIGINT) AS row_count FROM (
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
)
UNION ALL
SELECT 'status_audit_trail' AS view_name, CAST(count(*) AS BIGINT) AS row_count FROM (
WITH cal AS (
    SELECT CAST(strftime(d, '%Y%m%d') AS INTEGER) AS date_key, CAST(d AS DATE) AS full_date
    FROM generate_series(TIMESTAMP '2022-01-01', TIMESTAMP '2027-12-31', INTERVAL 1 DAY) AS g(d)
), p AS (
    SELECT * FROM dim_person WHERE is_current
)
SELECT l.changed_at, concat(coalesce(p.first_name, ''), ' ', coalesce(p.last_name, '')) AS changed_by, t.task_title,
       o.occurrence_id,
       CASE l.from_status_key WHEN 1 THEN 'Not Started' WHEN 2 THEN 'In Progress' WHEN 3 THEN 'Completed' END AS from_status,
       CASE l.to_status_key WHEN 1 THEN 'Not Started' WHEN 2 THEN 'In Progress' WHEN 3 THEN 'Completed' END AS to_status,
       l.change_reason, c.full_date AS change_date
FROM fact_status_change l
JOIN fact_task_occurrence o ON o.occurrence_key = l.occurrence_key
JOIN dim_task_definition t ON t.task_definition_key = l.task_definition_key
LEFT JOIN p ON p.person_key = l.changed_by_person_key
LEFT JOIN cal c ON c.date_key = l.change_date_key
WHERE l.to_status_key IN (1, 2, 3)
)
