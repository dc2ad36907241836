-- Open occurrences due before 2026-01-01, with days overdue.
WITH o AS (SELECT *, CASE WHEN strftime(TRY_STRPTIME(CAST(due_date_key AS VARCHAR), '%Y%m%d'), '%Y%m%d') = CAST(due_date_key AS VARCHAR) THEN CAST(TRY_STRPTIME(CAST(due_date_key AS VARCHAR), '%Y%m%d') AS DATE) END AS due FROM fact_task_occurrence)
SELECT o.occurrence_key, o.occurrence_id, t.task_code, o.due AS due_date,
       CAST(DATE '2026-01-01' - o.due AS INTEGER) AS days_overdue
FROM o LEFT JOIN dim_task_definition t ON t.task_definition_key = o.task_definition_key
WHERE o.status_key IN (1, 2) AND o.due < DATE '2026-01-01'
