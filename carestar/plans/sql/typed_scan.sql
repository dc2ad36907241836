-- Rows and declared columns of every table.
SELECT 'patient' AS table_name, CAST(9 AS BIGINT) AS column_count, CAST(count(*) AS BIGINT) AS row_count FROM patient
UNION ALL
SELECT 'practitioner' AS table_name, CAST(7 AS BIGINT) AS column_count, CAST(count(*) AS BIGINT) AS row_count FROM practitioner
UNION ALL
SELECT 'encounter' AS table_name, CAST(7 AS BIGINT) AS column_count, CAST(count(*) AS BIGINT) AS row_count FROM encounter
UNION ALL
SELECT 'observation' AS table_name, CAST(7 AS BIGINT) AS column_count, CAST(count(*) AS BIGINT) AS row_count FROM observation
UNION ALL
SELECT 'medication_request' AS table_name, CAST(7 AS BIGINT) AS column_count, CAST(count(*) AS BIGINT) AS row_count FROM medication_request
UNION ALL
SELECT 'dim_person' AS table_name, CAST(13 AS BIGINT) AS column_count, CAST(count(*) AS BIGINT) AS row_count FROM dim_person
UNION ALL
SELECT 'dim_task_definition' AS table_name, CAST(10 AS BIGINT) AS column_count, CAST(count(*) AS BIGINT) AS row_count FROM dim_task_definition
UNION ALL
SELECT 'fact_task_occurrence' AS table_name, CAST(14 AS BIGINT) AS column_count, CAST(count(*) AS BIGINT) AS row_count FROM fact_task_occurrence
UNION ALL
SELECT 'fact_status_change' AS table_name, CAST(11 AS BIGINT) AS column_count, CAST(count(*) AS BIGINT) AS row_count FROM fact_status_change
UNION ALL
SELECT 'person_change' AS table_name, CAST(8 AS BIGINT) AS column_count, CAST(count(*) AS BIGINT) AS row_count FROM person_change
UNION ALL
SELECT 'task_change' AS table_name, CAST(9 AS BIGINT) AS column_count, CAST(count(*) AS BIGINT) AS row_count FROM task_change
UNION ALL
SELECT 'status_event' AS table_name, CAST(6 AS BIGINT) AS column_count, CAST(count(*) AS BIGINT) AS row_count FROM status_event
