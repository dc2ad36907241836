-- Assignee re-pointed at the named person's version valid on the assignment date.
WITH o AS (
    SELECT occurrence_key, assignee_person_key, CASE WHEN strftime(TRY_STRPTIME(CAST(assigned_date_key AS VARCHAR), '%Y%m%d'), '%Y%m%d') = CAST(assigned_date_key AS VARCHAR) THEN CAST(TRY_STRPTIME(CAST(assigned_date_key AS VARCHAR), '%Y%m%d') AS DATE) END AS ad FROM fact_task_occurrence
), n AS (
    SELECT o.*, p.person_id FROM o LEFT JOIN dim_person p ON p.person_key = o.assignee_person_key
), v AS (
    SELECT n.occurrence_key, max(q.person_key) AS k
    FROM n JOIN dim_person q ON q.person_id = n.person_id AND n.ad BETWEEN q.effective_date AND q.expiry_date
    GROUP BY 1
)
SELECT n.occurrence_key, coalesce(v.k, n.assignee_person_key) AS assignee_person_key
FROM n LEFT JOIN v ON v.occurrence_key = n.occurrence_key
