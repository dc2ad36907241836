-- Per person across versions: assigned, completed, mean days from assignment over completed ones.
WITH g AS (
    SELECT p.person_id, count(*) AS assigned, count(*) FILTER (WHERE o.status_key = 3) AS completed,
           sum(o.days_from_assignment) FILTER (WHERE o.status_key = 3) AS s,
           count(o.days_from_assignment) FILTER (WHERE o.status_key = 3) AS n
    FROM fact_task_occurrence o JOIN dim_person p ON p.person_key = o.assignee_person_key
    GROUP BY 1
)
SELECT person_id, CAST(assigned AS BIGINT) AS assigned, CAST(completed AS BIGINT) AS completed,
       CAST(CASE WHEN n > 0 THEN sign(s) * ((20 * abs(s) + n) // (2 * n)) / 10.0 END AS DECIMAL(10,1))
           AS avg_days_from_assignment
FROM g
