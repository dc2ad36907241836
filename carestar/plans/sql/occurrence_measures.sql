-- Measures recomputed from the dates the keys spell, as of 2026-01-01.
WITH o AS (
    SELECT occurrence_key, CASE WHEN strftime(TRY_STRPTIME(CAST(assigned_date_key AS VARCHAR), '%Y%m%d'), '%Y%m%d') = CAST(assigned_date_key AS VARCHAR) THEN CAST(TRY_STRPTIME(CAST(assigned_date_key AS VARCHAR), '%Y%m%d') AS DATE) END AS a, CASE WHEN strftime(TRY_STRPTIME(CAST(due_date_key AS VARCHAR), '%Y%m%d'), '%Y%m%d') = CAST(due_date_key AS VARCHAR) THEN CAST(TRY_STRPTIME(CAST(due_date_key AS VARCHAR), '%Y%m%d') AS DATE) END AS d, CASE WHEN strftime(TRY_STRPTIME(CAST(completed_date_key AS VARCHAR), '%Y%m%d'), '%Y%m%d') = CAST(completed_date_key AS VARCHAR) THEN CAST(TRY_STRPTIME(CAST(completed_date_key AS VARCHAR), '%Y%m%d') AS DATE) END AS c
    FROM fact_task_occurrence
)
SELECT occurrence_key, CAST(c - a AS INTEGER) AS days_from_assignment,
       CAST(CASE WHEN c IS NOT NULL AND d IS NOT NULL THEN greatest(c - d, 0) END AS INTEGER) AS days_to_complete,
       CASE WHEN d IS NULL THEN false ELSE coalesce(c, DATE '2026-01-01') > d END AS is_overdue
FROM o
