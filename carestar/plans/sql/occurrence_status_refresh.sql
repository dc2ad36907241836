-- Status, completion date and measures from each occurrence's latest logged transition (as of 2026-01-01).
WITH last AS (
    SELECT occurrence_key, changed_at, to_status_key FROM (
        SELECT *, row_number() OVER (PARTITION BY occurrence_key ORDER BY changed_at DESC, change_key DESC) AS rn
        FROM fact_status_change
    ) WHERE rn = 1
), o AS (
    SELECT o.occurrence_key, coalesce(l.to_status_key, o.status_key) AS sk,
           CASE WHEN l.to_status_key = 3 THEN CAST(l.changed_at AS DATE) END AS c,
           CASE WHEN strftime(TRY_STRPTIME(CAST(o.assigned_date_key AS VARCHAR), '%Y%m%d'), '%Y%m%d') = CAST(o.assigned_date_key AS VARCHAR) THEN CAST(TRY_STRPTIME(CAST(o.assigned_date_key AS VARCHAR), '%Y%m%d') AS DATE) END AS a, CASE WHEN strftime(TRY_STRPTIME(CAST(o.due_date_key AS VARCHAR), '%Y%m%d'), '%Y%m%d') = CAST(o.due_date_key AS VARCHAR) THEN CAST(TRY_STRPTIME(CAST(o.due_date_key AS VARCHAR), '%Y%m%d') AS DATE) END AS d
    FROM fact_task_occurrence o LEFT JOIN last l ON l.occurrence_key = o.occurrence_key
)
SELECT occurrence_key, sk AS status_key, CAST(strftime(c, '%Y%m%d') AS INTEGER) AS completed_date_key,
       CAST(c - a AS INTEGER) AS days_from_assignment,
       CAST(CASE WHEN c IS NOT NULL AND d IS NOT NULL THEN greatest(c - d, 0) END AS INTEGER) AS days_to_complete,
       CASE WHEN d IS NULL THEN false ELSE coalesce(c, DATE '2026-01-01') > d END AS is_overdue
FROM o
