-- Per due month and cadence: due, completed, completed on time, open past due (as of 2026-01-01).
WITH o AS (
    SELECT o.status_key, t.cadence, CASE WHEN strftime(TRY_STRPTIME(CAST(o.due_date_key AS VARCHAR), '%Y%m%d'), '%Y%m%d') = CAST(o.due_date_key AS VARCHAR) THEN CAST(TRY_STRPTIME(CAST(o.due_date_key AS VARCHAR), '%Y%m%d') AS DATE) END AS due, CASE WHEN strftime(TRY_STRPTIME(CAST(o.completed_date_key AS VARCHAR), '%Y%m%d'), '%Y%m%d') = CAST(o.completed_date_key AS VARCHAR) THEN CAST(TRY_STRPTIME(CAST(o.completed_date_key AS VARCHAR), '%Y%m%d') AS DATE) END AS done
    FROM fact_task_occurrence o
    JOIN dim_task_definition t ON t.task_definition_key = o.task_definition_key
    WHERE o.due_date_key IS NOT NULL
)
SELECT strftime(due, '%Y-%m') AS due_month, cadence, CAST(count(*) AS BIGINT) AS occurrences,
       CAST(count(*) FILTER (WHERE status_key = 3) AS BIGINT) AS completed,
       CAST(count(*) FILTER (WHERE status_key = 3 AND done <= due) AS BIGINT) AS on_time,
       CAST(count(*) FILTER (WHERE status_key IN (1, 2) AND due < DATE '2026-01-01') AS BIGINT) AS open_overdue
FROM o
GROUP BY 1, 2
