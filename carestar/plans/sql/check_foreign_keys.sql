-- References to parents that do not exist; statuses 1-3, dates spelled within 2022-2027.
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
