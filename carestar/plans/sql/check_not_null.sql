-- Rows leaving a required column empty.
SELECT 'patient' AS table_name, 'not_null:id' AS rule, lower(id) AS row_key FROM patient WHERE id IS NULL
UNION ALL
SELECT 'patient' AS table_name, 'not_null:identifier' AS rule, lower(id) AS row_key FROM patient WHERE identifier IS NULL
UNION ALL
SELECT 'patient' AS table_name, 'not_null:name' AS rule, lower(id) AS row_key FROM patient WHERE name IS NULL
UNION ALL
SELECT 'practitioner' AS table_name, 'not_null:id' AS rule, lower(id) AS row_key FROM practitioner WHERE id IS NULL
UNION ALL
SELECT 'practitioner' AS table_name, 'not_null:identifier' AS rule, lower(id) AS row_key FROM practitioner WHERE identifier IS NULL
UNION ALL
SELECT 'practitioner' AS table_name, 'not_null:name' AS rule, lower(id) AS row_key FROM practitioner WHERE name IS NULL
UNION ALL
SELECT 'encounter' AS table_name, 'not_null:id' AS rule, lower(id) AS row_key FROM encounter WHERE id IS NULL
UNION ALL
SELECT 'encounter' AS table_name, 'not_null:patient_id' AS rule, lower(id) AS row_key FROM encounter WHERE patient_id IS NULL
UNION ALL
SELECT 'encounter' AS table_name, 'not_null:status' AS rule, lower(id) AS row_key FROM encounter WHERE status IS NULL
UNION ALL
SELECT 'observation' AS table_name, 'not_null:id' AS rule, lower(id) AS row_key FROM observation WHERE id IS NULL
UNION ALL
SELECT 'observation' AS table_name, 'not_null:patient_id' AS rule, lower(id) AS row_key FROM observation WHERE patient_id IS NULL
UNION ALL
SELECT 'observation' AS table_name, 'not_null:type' AS rule, lower(id) AS row_key FROM observation WHERE type IS NULL
UNION ALL
SELECT 'observation' AS table_name, 'not_null:value' AS rule, lower(id) AS row_key FROM observation WHERE value IS NULL
UNION ALL
SELECT 'medication_request' AS table_name, 'not_null:id' AS rule, lower(id) AS row_key FROM medication_request WHERE id IS NULL
UNION ALL
SELECT 'medication_request' AS table_name, 'not_null:patient_id' AS rule, lower(id) AS row_key FROM medication_request WHERE patient_id IS NULL
UNION ALL
SELECT 'medication_request' AS table_name, 'not_null:practitioner_id' AS rule, lower(id) AS row_key FROM medication_request WHERE practitioner_id IS NULL
UNION ALL
SELECT 'medication_request' AS table_name, 'not_null:medication_name' AS rule, lower(id) AS row_key FROM medication_request WHERE medication_name IS NULL
UNION ALL
SELECT 'medication_request' AS table_name, 'not_null:status' AS rule, lower(id) AS row_key FROM medication_request WHERE status IS NULL
UNION ALL
SELECT 'dim_person' AS table_name, 'not_null:person_key' AS rule, CAST(person_key AS VARCHAR) AS row_key FROM dim_person WHERE person_key IS NULL
UNION ALL
SELECT 'dim_person' AS table_name, 'not_null:person_id' AS rule, CAST(person_key AS VARCHAR) AS row_key FROM dim_person WHERE person_id IS NULL
UNION ALL
SELECT 'dim_person' AS table_name, 'not_null:first_name' AS rule, CAST(person_key AS VARCHAR) AS row_key FROM dim_person WHERE first_name IS NULL
UNION ALL
SELECT 'dim_person' AS table_name, 'not_null:last_name' AS rule, CAST(person_key AS VARCHAR) AS row_key FROM dim_person WHERE last_name IS NULL
UNION ALL
SELECT 'dim_person' AS table_name, 'not_null:person_status' AS rule, CAST(person_key AS VARCHAR) AS row_key FROM dim_person WHERE person_status IS NULL
UNION ALL
SELECT 'dim_person' AS table_name, 'not_null:effective_date' AS rule, CAST(person_key AS VARCHAR) AS row_key FROM dim_person WHERE effective_date IS NULL
UNION ALL
SELECT 'dim_person' AS table_name, 'not_null:expiry_date' AS rule, CAST(person_key AS VARCHAR) AS row_key FROM dim_person WHERE expiry_date IS NULL
UNION ALL
SELECT 'dim_person' AS table_name, 'not_null:is_current' AS rule, CAST(person_key AS VARCHAR) AS row_key FROM dim_person WHERE is_current IS NULL
UNION ALL
SELECT 'dim_person' AS table_name, 'not_null:created_on' AS rule, CAST(person_key AS VARCHAR) AS row_key FROM dim_person WHERE created_on IS NULL
UNION ALL
SELECT 'dim_person' AS table_name, 'not_null:updated_on' AS rule, CAST(person_key AS VARCHAR) AS row_key FROM dim_person WHERE updated_on IS NULL
UNION ALL
SELECT 'dim_task_definition' AS table_name, 'not_null:task_definition_key' AS rule, CAST(task_definition_key AS VARCHAR) AS row_key FROM dim_task_definition WHERE task_definition_key IS NULL
UNION ALL
SELECT 'dim_task_definition' AS table_name, 'not_null:task_code' AS rule, CAST(task_definition_key AS VARCHAR) AS row_key FROM dim_task_definition WHERE task_code IS NULL
UNION ALL
SELECT 'dim_task_definition' AS table_name, 'not_null:task_title' AS rule, CAST(task_definition_key AS VARCHAR) AS row_key FROM dim_task_definition WHERE task_title IS NULL
UNION ALL
SELECT 'dim_task_definition' AS table_name, 'not_null:cadence' AS rule, CAST(task_definition_key AS VARCHAR) AS row_key FROM dim_task_definition WHERE cadence IS NULL
UNION ALL
SELECT 'dim_task_definition' AS table_name, 'not_null:max_occurrences' AS rule, CAST(task_definition_key AS VARCHAR) AS row_key FROM dim_task_definition WHERE max_occurrences IS NULL
UNION ALL
SELECT 'dim_task_definition' AS table_name, 'not_null:priority' AS rule, CAST(task_definition_key AS VARCHAR) AS row_key FROM dim_task_definition WHERE priority IS NULL
UNION ALL
SELECT 'dim_task_definition' AS table_name, 'not_null:is_active' AS rule, CAST(task_definition_key AS VARCHAR) AS row_key FROM dim_task_definition WHERE is_active IS NULL
UNION ALL
SELECT 'dim_task_definition' AS table_name, 'not_null:created_on' AS rule, CAST(task_definition_key AS VARCHAR) AS row_key FROM dim_task_definition WHERE created_on IS NULL
UNION ALL
SELECT 'dim_task_definition' AS table_name, 'not_null:updated_on' AS rule, CAST(task_definition_key AS VARCHAR) AS row_key FROM dim_task_definition WHERE updated_on IS NULL
UNION ALL
SELECT 'fact_task_occurrence' AS table_name, 'not_null:occurrence_key' AS rule, CAST(occurrence_key AS VARCHAR) AS row_key FROM fact_task_occurrence WHERE occurrence_key IS NULL
UNION ALL
SELECT 'fact_task_occurrence' AS table_name, 'not_null:task_definition_key' AS rule, CAST(occurrence_key AS VARCHAR) AS row_key FROM fact_task_occurrence WHERE task_definition_key IS NULL
UNION ALL
SELECT 'fact_task_occurrence' AS table_name, 'not_null:status_key' AS rule, CAST(occurrence_key AS VARCHAR) AS row_key FROM fact_task_occurrence WHERE status_key IS NULL
UNION ALL
SELECT 'fact_task_occurrence' AS table_name, 'not_null:occurrence_id' AS rule, CAST(occurrence_key AS VARCHAR) AS row_key FROM fact_task_occurrence WHERE occurrence_id IS NULL
UNION ALL
SELECT 'fact_task_occurrence' AS table_name, 'not_null:occurrence_index' AS rule, CAST(occurrence_key AS VARCHAR) AS row_key FROM fact_task_occurrence WHERE occurrence_index IS NULL
UNION ALL
SELECT 'fact_task_occurrence' AS table_name, 'not_null:is_overdue' AS rule, CAST(occurrence_key AS VARCHAR) AS row_key FROM fact_task_occurrence WHERE is_overdue IS NULL
UNION ALL
SELECT 'fact_task_occurrence' AS table_name, 'not_null:created_on' AS rule, CAST(occurrence_key AS VARCHAR) AS row_key FROM fact_task_occurrence WHERE created_on IS NULL
UNION ALL
SELECT 'fact_task_occurrence' AS table_name, 'not_null:updated_on' AS rule, CAST(occurrence_key AS VARCHAR) AS row_key FROM fact_task_occurrence WHERE updated_on IS NULL
UNION ALL
SELECT 'fact_status_change' AS table_name, 'not_null:change_key' AS rule, CAST(change_key AS VARCHAR) AS row_key FROM fact_status_change WHERE change_key IS NULL
UNION ALL
SELECT 'fact_status_change' AS table_name, 'not_null:occurrence_key' AS rule, CAST(change_key AS VARCHAR) AS row_key FROM fact_status_change WHERE occurrence_key IS NULL
UNION ALL
SELECT 'fact_status_change' AS table_name, 'not_null:task_definition_key' AS rule, CAST(change_key AS VARCHAR) AS row_key FROM fact_status_change WHERE task_definition_key IS NULL
UNION ALL
SELECT 'fact_status_change' AS table_name, 'not_null:to_status_key' AS rule, CAST(change_key AS VARCHAR) AS row_key FROM fact_status_change WHERE to_status_key IS NULL
UNION ALL
SELECT 'fact_status_change' AS table_name, 'not_null:changed_at' AS rule, CAST(change_key AS VARCHAR) AS row_key FROM fact_status_change WHERE changed_at IS NULL
UNION ALL
SELECT 'fact_status_change' AS table_name, 'not_null:created_on' AS rule, CAST(change_key AS VARCHAR) AS row_key FROM fact_status_change WHERE created_on IS NULL
UNION ALL
SELECT 'fact_status_change' AS table_name, 'not_null:updated_on' AS rule, CAST(change_key AS VARCHAR) AS row_key FROM fact_status_change WHERE updated_on IS NULL
