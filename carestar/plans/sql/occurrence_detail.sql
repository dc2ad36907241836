-- One labelled row per occurrence with a known task and status; dates from a calendar of 2022-2027.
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
