-- Violations of a clinical batch checked against itself: required columns, keys, references and widths.
SELECT table_name, rule, row_key FROM (
SELECT * FROM (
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
)
UNION ALL
SELECT * FROM (
SELECT 'patient' AS table_name, 'unique:id' AS rule, lower(id) AS row_key FROM patient WHERE id IS NOT NULL AND (lower(id)) IN (SELECT lower(id) FROM patient WHERE id IS NOT NULL GROUP BY lower(id) HAVING count(*) > 1)
UNION ALL
SELECT 'patient' AS table_name, 'unique:identifier' AS rule, lower(id) AS row_key FROM patient WHERE identifier IS NOT NULL AND (identifier) IN (SELECT identifier FROM patient WHERE identifier IS NOT NULL GROUP BY identifier HAVING count(*) > 1)
UNION ALL
SELECT 'practitioner' AS table_name, 'unique:id' AS rule, lower(id) AS row_key FROM practitioner WHERE id IS NOT NULL AND (lower(id)) IN (SELECT lower(id) FROM practitioner WHERE id IS NOT NULL GROUP BY lower(id) HAVING count(*) > 1)
UNION ALL
SELECT 'practitioner' AS table_name, 'unique:identifier' AS rule, lower(id) AS row_key FROM practitioner WHERE identifier IS NOT NULL AND (identifier) IN (SELECT identifier FROM practitioner WHERE identifier IS NOT NULL GROUP BY identifier HAVING count(*) > 1)
UNION ALL
SELECT 'encounter' AS table_name, 'unique:id' AS rule, lower(id) AS row_key FROM encounter WHERE id IS NOT NULL AND (lower(id)) IN (SELECT lower(id) FROM encounter WHERE id IS NOT NULL GROUP BY lower(id) HAVING count(*) > 1)
UNION ALL
SELECT 'observation' AS table_name, 'unique:id' AS rule, lower(id) AS row_key FROM observation WHERE id IS NOT NULL AND (lower(id)) IN (SELECT lower(id) FROM observation WHERE id IS NOT NULL GROUP BY lower(id) HAVING count(*) > 1)
UNION ALL
SELECT 'medication_request' AS table_name, 'unique:id' AS rule, lower(id) AS row_key FROM medication_request WHERE id IS NOT NULL AND (lower(id)) IN (SELECT lower(id) FROM medication_request WHERE id IS NOT NULL GROUP BY lower(id) HAVING count(*) > 1)
UNION ALL
SELECT 'dim_person' AS table_name, 'unique:person_key' AS rule, CAST(person_key AS VARCHAR) AS row_key FROM dim_person WHERE person_key IS NOT NULL AND (person_key) IN (SELECT person_key FROM dim_person WHERE person_key IS NOT NULL GROUP BY person_key HAVING count(*) > 1)
UNION ALL
SELECT 'dim_person' AS table_name, 'unique:person_id+effective_date' AS rule, CAST(person_key AS VARCHAR) AS row_key FROM dim_person WHERE person_id IS NOT NULL AND effective_date IS NOT NULL AND (person_id, effective_date) IN (SELECT person_id, effective_date FROM dim_person WHERE person_id IS NOT NULL AND effective_date IS NOT NULL GROUP BY person_id, effective_date HAVING count(*) > 1)
UNION ALL
SELECT 'dim_task_definition' AS table_name, 'unique:task_definition_key' AS rule, CAST(task_definition_key AS VARCHAR) AS row_key FROM dim_task_definition WHERE task_definition_key IS NOT NULL AND (task_definition_key) IN (SELECT task_definition_key FROM dim_task_definition WHERE task_definition_key IS NOT NULL GROUP BY task_definition_key HAVING count(*) > 1)
UNION ALL
SELECT 'dim_task_definition' AS table_name, 'unique:task_code' AS rule, CAST(task_definition_key AS VARCHAR) AS row_key FROM dim_task_definition WHERE task_code IS NOT NULL AND (task_code) IN (SELECT task_code FROM dim_task_definition WHERE task_code IS NOT NULL GROUP BY task_code HAVING count(*) > 1)
UNION ALL
SELECT 'fact_task_occurrence' AS table_name, 'unique:occurrence_key' AS rule, CAST(occurrence_key AS VARCHAR) AS row_key FROM fact_task_occurrence WHERE occurrence_key IS NOT NULL AND (occurrence_key) IN (SELECT occurrence_key FROM fact_task_occurrence WHERE occurrence_key IS NOT NULL GROUP BY occurrence_key HAVING count(*) > 1)
UNION ALL
SELECT 'fact_task_occurrence' AS table_name, 'unique:occurrence_id' AS rule, CAST(occurrence_key AS VARCHAR) AS row_key FROM fact_task_occurrence WHERE occurrence_id IS NOT NULL AND (occurrence_id) IN (SELECT occurrence_id FROM fact_task_occurrence WHERE occurrence_id IS NOT NULL GROUP BY occurrence_id HAVING count(*) > 1)
UNION ALL
SELECT 'fact_status_change' AS table_name, 'unique:change_key' AS rule, CAST(change_key AS VARCHAR) AS row_key FROM fact_status_change WHERE change_key IS NOT NULL AND (change_key) IN (SELECT change_key FROM fact_status_change WHERE change_key IS NOT NULL GROUP BY change_key HAVING count(*) > 1)
)
UNION ALL
SELECT * FROM (
SELECT 'encounter' AS table_name, 'fk:patient_id' AS rule, lower(id) AS row_key FROM encounter WHERE patient_id IS NOT NULL AND lower(patient_id) NOT IN (SELECT lower(id) FROM patient WHERE id IS NOT NULL)
UNION ALL
SELECT 'encounter' AS table_name, 'fk:practitioner_id' AS rule, lower(id) AS row_key FROM encounter WHERE practitioner_id IS NOT NULL AND lower(practitioner_id) NOT IN (SELECT lower(id) FROM practitioner WHERE id IS NOT NULL)
UNION ALL
SELECT 'observation' AS table_name, 'fk:patient_id' AS rule, lower(id) AS row_key FROM observation WHERE patient_id IS NOT NULL AND lower(patient_id) NOT IN (SELECT lower(id) FROM patient WHERE id IS NOT NULL)
UNION ALL
SELECT 'observation' AS table_name, 'fk:encounter_id' AS rule, lower(id) AS row_key FROM observation WHERE encounter_id IS NOT NULL AND lower(encounter_id) NOT IN (SELECT lower(id) FROM encounter WHERE id IS NOT NULL)
UNION ALL
SELECT 'medication_request' AS table_name, 'fk:patient_id' AS rule, lower(id) AS row_key FROM medication_request WHERE patient_id IS NOT NULL AND lower(patient_id) NOT IN (SELECT lower(id) FROM patient WHERE id IS NOT NULL)
UNION ALL
SELECT 'medication_request' AS table_name, 'fk:practitioner_id' AS rule, lower(id) AS row_key FROM medication_request WHERE practitioner_id IS NOT NULL AND lower(practitioner_id) NOT IN (SELECT lower(id) FROM practitioner WHERE id IS NOT NULL)
UNION ALL
SELECT 'fact_task_occurrence' AS table_name, 'fk:task_definition_key' AS rule, CAST(occurrence_key AS VARCHAR) AS row_key FROM fact_task_occurrence WHERE task_definition_key IS NOT NULL AND task_definition_key NOT IN (SELECT task_definition_key FROM dim_task_definition WHERE task_definition_key IS NOT NULL)
UNION ALL
SELECT 'fact_task_occurrence' AS table_name, 'fk:assignee_person_key' AS rule, CAST(occurrence_key AS VARCHAR) AS row_key FROM fact_task_occurrence WHERE assignee_person_key IS NOT NULL AND assignee_person_key NOT IN (SELECT person_key FROM dim_person WHERE person_key IS NOT NULL)
UNION ALL
SELECT 'fact_status_change' AS table_name, 'fk:occurrence_key' AS rule, CAST(change_key AS VARCHAR) AS row_key FROM fact_status_change WHERE occurrence_key IS NOT NULL AND occurrence_key NOT IN (SELECT occurrence_key FROM fact_task_occurrence WHERE occurrence_key IS NOT NULL)
UNION ALL
SELECT 'fact_status_change' AS table_name, 'fk:task_definition_key' AS rule, CAST(change_key AS VARCHAR) AS row_key FROM fact_status_change WHERE task_definition_key IS NOT NULL AND task_definition_key NOT IN (SELECT task_definition_key FROM dim_task_definition WHERE task_definition_key IS NOT NULL)
UNION ALL
SELECT 'fact_status_change' AS table_name, 'fk:changed_by_person_key' AS rule, CAST(change_key AS VARCHAR) AS row_key FROM fact_status_change WHERE changed_by_person_key IS NOT NULL AND changed_by_person_key NOT IN (SELECT person_key FROM dim_person WHERE person_key IS NOT NULL)
UNION ALL
SELECT 'fact_task_occurrence' AS table_name, 'fk:status_key' AS rule, CAST(occurrence_key AS VARCHAR) AS row_key FROM fact_task_occurrence WHERE status_key IS NOT NULL AND status_key NOT IN (1, 2, 3)
UNION ALL
SELECT 'fact_status_change' AS table_name, 'fk:from_status_key' AS rule, CAST(change_key AS VARCHAR) AS row_key FROM fact_status_change WHERE from_status_key IS NOT NULL AND from_status_key NOT IN (1, 2, 3)
UNION ALL
SELECT 'fact_status_change' AS table_name, 'fk:to_status_key' AS rule, CAST(change_key AS VARCHAR) AS row_key FROM fact_status_change WHERE to_status_key IS NOT NULL AND to_status_key NOT IN (1, 2, 3)
UNION ALL
SELECT 'fact_task_occurrence' AS table_name, 'fk:assigned_date_key' AS rule, CAST(occurrence_key AS VARCHAR) AS row_key FROM fact_task_occurrence WHERE assigned_date_key IS NOT NULL AND NOT coalesce(CASE WHEN strftime(TRY_STRPTIME(CAST(assigned_date_key AS VARCHAR), '%Y%m%d'), '%Y%m%d') = CAST(assigned_date_key AS VARCHAR) THEN CAST(TRY_STRPTIME(CAST(assigned_date_key AS VARCHAR), '%Y%m%d') AS DATE) END BETWEEN DATE '2022-01-01' AND DATE '2027-12-31', false)
UNION ALL
SELECT 'fact_task_occurrence' AS table_name, 'fk:due_date_key' AS rule, CAST(occurrence_key AS VARCHAR) AS row_key FROM fact_task_occurrence WHERE due_date_key IS NOT NULL AND NOT coalesce(CASE WHEN strftime(TRY_STRPTIME(CAST(due_date_key AS VARCHAR), '%Y%m%d'), '%Y%m%d') = CAST(due_date_key AS VARCHAR) THEN CAST(TRY_STRPTIME(CAST(due_date_key AS VARCHAR), '%Y%m%d') AS DATE) END BETWEEN DATE '2022-01-01' AND DATE '2027-12-31', false)
UNION ALL
SELECT 'fact_task_occurrence' AS table_name, 'fk:completed_date_key' AS rule, CAST(occurrence_key AS VARCHAR) AS row_key FROM fact_task_occurrence WHERE completed_date_key IS NOT NULL AND NOT coalesce(CASE WHEN strftime(TRY_STRPTIME(CAST(completed_date_key AS VARCHAR), '%Y%m%d'), '%Y%m%d') = CAST(completed_date_key AS VARCHAR) THEN CAST(TRY_STRPTIME(CAST(completed_date_key AS VARCHAR), '%Y%m%d') AS DATE) END BETWEEN DATE '2022-01-01' AND DATE '2027-12-31', false)
UNION ALL
SELECT 'fact_status_change' AS table_name, 'fk:change_date_key' AS rule, CAST(change_key AS VARCHAR) AS row_key FROM fact_status_change WHERE change_date_key IS NOT NULL AND NOT coalesce(CASE WHEN strftime(TRY_STRPTIME(CAST(change_date_key AS VARCHAR), '%Y%m%d'), '%Y%m%d') = CAST(change_date_key AS VARCHAR) THEN CAST(TRY_STRPTIME(CAST(change_date_key AS VARCHAR), '%Y%m%d') AS DATE) END BETWEEN DATE '2022-01-01' AND DATE '2027-12-31', false)
)
UNION ALL
SELECT * FROM (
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
)
)
WHERE table_name IN ('patient', 'practitioner', 'encounter', 'observation', 'medication_request')
