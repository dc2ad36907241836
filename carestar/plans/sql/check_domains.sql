-- Values outside their allowed lists, compared exactly.
SELECT 'dim_person' AS table_name, 'domain:person_status' AS rule, CAST(person_key AS VARCHAR) AS row_key FROM dim_person WHERE person_status NOT IN ('active', 'inactive', 'suspended')
UNION ALL
SELECT 'dim_task_definition' AS table_name, 'domain:cadence' AS rule, CAST(task_definition_key AS VARCHAR) AS row_key FROM dim_task_definition WHERE cadence NOT IN ('once', 'daily', 'weekly', 'monthly')
UNION ALL
SELECT 'dim_task_definition' AS table_name, 'domain:priority' AS rule, CAST(task_definition_key AS VARCHAR) AS row_key FROM dim_task_definition WHERE priority NOT IN ('low', 'normal', 'high', 'critical')
