-- Occurrences moved from completed back to an open status.
SELECT l.occurrence_key, o.occurrence_id, t.task_code, CAST(count(*) AS BIGINT) AS reopens,
       min(l.changed_at) AS first_reopened_at, max(l.changed_at) AS last_reopened_at
FROM fact_status_change l
JOIN fact_task_occurrence o ON o.occurrence_key = l.occurrence_key
LEFT JOIN dim_task_definition t ON t.task_definition_key = o.task_definition_key
WHERE l.from_status_key = 3 AND l.to_status_key IN (1, 2)
GROUP BY l.occurrence_key, o.occurrence_id, t.task_code
