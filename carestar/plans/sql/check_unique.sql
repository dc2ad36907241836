-- Rows whose key value occurs more than once; clinical ids compared lower-cased.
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
