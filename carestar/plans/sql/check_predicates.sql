-- Rows breaking a declared row rule; a NULL result passes.
SELECT 'dim_task_definition' AS table_name, 'check:max_occurrences_positive' AS rule, CAST(task_definition_key AS VARCHAR) AS row_key FROM dim_task_definition WHERE NOT (max_occurrences > 0)
UNION ALL
SELECT 'fact_task_occurrence' AS table_name, 'check:occurrence_index_min' AS rule, CAST(occurrence_key AS VARCHAR) AS row_key FROM fact_task_occurrence WHERE NOT (occurrence_index >= 1)
UNION ALL
SELECT 'fact_task_occurrence' AS table_name, 'check:days_to_complete_min' AS rule, CAST(occurrence_key AS VARCHAR) AS row_key FROM fact_task_occurrence WHERE NOT (days_to_complete >= 0)
UNION ALL
SELECT 'fact_task_occurrence' AS table_name, 'check:days_from_assignment_min' AS rule, CAST(occurrence_key AS VARCHAR) AS row_key FROM fact_task_occurrence WHERE NOT (days_from_assignment >= 0)
UNION ALL
SELECT 'fact_status_change' AS table_name, 'check:status_differs' AS rule, CAST(change_key AS VARCHAR) AS row_key FROM fact_status_change WHERE NOT (from_status_key IS NULL OR from_status_key <> to_status_key)
