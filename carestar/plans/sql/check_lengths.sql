-- Text longer than its declared width in characters.
SELECT 'patient' AS table_name, 'length:identifier' AS rule, lower(id) AS row_key FROM patient WHERE length(identifier) > 255
UNION ALL
SELECT 'patient' AS table_name, 'length:name' AS rule, lower(id) AS row_key FROM patient WHERE length(name) > 255
UNION ALL
SELECT 'patient' AS table_name, 'length:telecom' AS rule, lower(id) AS row_key FROM patient WHERE length(telecom) > 255
UNION ALL
SELECT 'patient' AS table_name, 'length:gender' AS rule, lower(id) AS row_key FROM patient WHERE length(gender) > 10
UNION ALL
SELECT 'practitioner' AS table_name, 'length:identifier' AS rule, lower(id) AS row_key FROM practitioner WHERE length(identifier) > 255
UNION ALL
SELECT 'practitioner' AS table_name, 'length:name' AS rule, lower(id) AS row_key FROM practitioner WHERE length(name) > 255
UNION ALL
SELECT 'practitioner' AS table_name, 'length:specialty' AS rule, lower(id) AS row_key FROM practitioner WHERE length(specialty) > 255
UNION ALL
SELECT 'practitioner' AS table_name, 'length:telecom' AS rule, lower(id) AS row_key FROM practitioner WHERE length(telecom) > 255
UNION ALL
SELECT 'encounter' AS table_name, 'length:status' AS rule, lower(id) AS row_key FROM encounter WHERE length(status) > 50
UNION ALL
SELECT 'observation' AS table_name, 'length:type' AS rule, lower(id) AS row_key FROM observation WHERE length(type) > 255
UNION ALL
SELECT 'observation' AS table_name, 'length:value' AS rule, lower(id) AS row_key FROM observation WHERE length(value) > 255
UNION ALL
SELECT 'observation' AS table_name, 'length:unit' AS rule, lower(id) AS row_key FROM observation WHERE length(unit) > 50
UNION ALL
SELECT 'medication_request' AS table_name, 'length:medication_name' AS rule, lower(id) AS row_key FROM medication_request WHERE length(medication_name) > 255
UNION ALL
SELECT 'medication_request' AS table_name, 'length:dosage' AS rule, lower(id) AS row_key FROM medication_request WHERE length(dosage) > 255
UNION ALL
SELECT 'medication_request' AS table_name, 'length:status' AS rule, lower(id) AS row_key FROM medication_request WHERE length(status) > 50
UNION ALL
SELECT 'dim_person' AS table_name, 'length:person_id' AS rule, CAST(person_key AS VARCHAR) AS row_key FROM dim_person WHERE length(person_id) > 64
UNION ALL
SELECT 'dim_person' AS table_name, 'length:first_name' AS rule, CAST(person_key AS VARCHAR) AS row_key FROM dim_person WHERE length(first_name) > 100
UNION ALL
SELECT 'dim_person' AS table_name, 'length:last_name' AS rule, CAST(person_key AS VARCHAR) AS row_key FROM dim_person WHERE length(last_name) > 100
UNION ALL
SELECT 'dim_person' AS table_name, 'length:email' AS rule, CAST(person_key AS VARCHAR) AS row_key FROM dim_person WHERE length(email) > 150
UNION ALL
SELECT 'dim_person' AS table_name, 'length:department' AS rule, CAST(person_key AS VARCHAR) AS row_key FROM dim_person WHERE length(department) > 100
UNION ALL
SELECT 'dim_person' AS table_name, 'length:role_title' AS rule, CAST(person_key AS VARCHAR) AS row_key FROM dim_person WHERE length(role_title) > 100
UNION ALL
SELECT 'dim_person' AS table_name, 'length:person_status' AS rule, CAST(person_key AS VARCHAR) AS row_key FROM dim_person WHERE length(person_status) > 20
UNION ALL
SELECT 'dim_task_definition' AS table_name, 'length:task_code' AS rule, CAST(task_definition_key AS VARCHAR) AS row_key FROM dim_task_definition WHERE length(task_code) > 100
UNION ALL
SELECT 'dim_task_definition' AS table_name, 'length:task_title' AS rule, CAST(task_definition_key AS VARCHAR) AS row_key FROM dim_task_definition WHERE length(task_title) > 255
UNION ALL
SELECT 'dim_task_definition' AS table_name, 'length:cadence' AS rule, CAST(task_definition_key AS VARCHAR) AS row_key FROM dim_task_definition WHERE length(cadence) > 20
UNION ALL
SELECT 'dim_task_definition' AS table_name, 'length:priority' AS rule, CAST(task_definition_key AS VARCHAR) AS row_key FROM dim_task_definition WHERE length(priority) > 20
UNION ALL
SELECT 'fact_task_occurrence' AS table_name, 'length:occurrence_id' AS rule, CAST(occurrence_key AS VARCHAR) AS row_key FROM fact_task_occurrence WHERE length(occurrence_id) > 100
