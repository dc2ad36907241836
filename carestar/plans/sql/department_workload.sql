-- Occurrences per department of the assignee's current version (greatest key among current rows).
WITH cur AS (
    SELECT person_id, department FROM (
        SELECT person_id, department, row_number() OVER (PARTITION BY person_id ORDER BY person_key DESC) AS rn
        FROM dim_person WHERE is_current
    ) WHERE rn = 1
)
SELECT cur.department,
       CAST(count(*) FILTER (WHERE o.status_key IN (1, 2)) AS BIGINT) AS open,
       CAST(count(*) FILTER (WHERE o.status_key = 3) AS BIGINT) AS completed,
       CAST(count(*) FILTER (WHERE o.is_overdue) AS BIGINT) AS overdue,
       CAST(count(*) AS BIGINT) AS total
FROM fact_task_occurrence o
LEFT JOIN dim_person km ON km.person_key = o.assignee_person_key
LEFT JOIN cur ON cur.person_id = km.person_id
GROUP BY 1
