-- Share of work still open after each day, as known on 1 January 2026.
WITH o AS (
    SELECT task_definition_key, coalesce(status_key = 3, false) AS done, DATE '2026-01-01' AS as_of,
           try_strptime(assigned_date_key::VARCHAR, '%Y%m%d')::DATE AS assigned,
           try_strptime(completed_date_key::VARCHAR, '%Y%m%d')::DATE AS completed
    FROM fact_task_occurrence
), w AS (
    SELECT priority, done AND completed <= as_of AS finished,
           CASE WHEN done AND completed <= as_of THEN completed - assigned ELSE as_of - assigned END AS day_no
    FROM o LEFT JOIN dim_task_definition USING (task_definition_key)
    WHERE assigned IS NOT NULL AND NOT (done AND completed IS NULL)
), days AS (
    SELECT DISTINCT priority, day_no FROM w WHERE finished AND day_no >= 0
), counts AS (
    SELECT days.priority, days.day_no, count(*) AS at_risk, count(*) FILTER (w.finished AND w.day_no = days.day_no) AS completed
    FROM days JOIN w ON w.priority IS NOT DISTINCT FROM days.priority AND w.day_no >= days.day_no
    GROUP BY ALL
)
SELECT a.priority, a.day_no::INTEGER AS day_no, a.at_risk, a.completed, product(1 - b.completed / b.at_risk) AS share_open
FROM counts a JOIN counts b ON b.priority IS NOT DISTINCT FROM a.priority AND b.day_no <= a.day_no
GROUP BY ALL
