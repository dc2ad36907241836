-- One labelled row per logged transition to a known status.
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
