-- Task dimension after upserting the winning valid change per code (now = 2026-02-01).
WITH w AS (
    SELECT * FROM (
        SELECT *, row_number() OVER (PARTITION BY task_code
                                     ORDER BY changed_at DESC, task_title DESC, task_description DESC NULLS LAST,
                                              cadence DESC, max_occurrences DESC, priority DESC NULLS LAST,
                                              is_active DESC NULLS LAST, start_date DESC NULLS LAST) AS rn
        FROM task_change
        WHERE cadence IN ('once', 'daily', 'weekly', 'monthly') AND max_occurrences BETWEEN 1 AND 32767
          AND (priority IS NULL OR priority IN ('low', 'normal', 'high', 'critical'))
    ) WHERE rn = 1
), m AS (
    SELECT s.*, w.task_code AS w_code, w.task_title AS w_title, w.task_description AS w_desc, w.cadence AS w_cad,
           w.max_occurrences AS w_max, w.priority AS w_pri, w.is_active AS w_act
    FROM dim_task_definition s LEFT JOIN w ON w.task_code = s.task_code
), n AS (
    SELECT task_definition_key, task_code, created_on, updated_on,
           task_title AS o1, task_description AS o2, cadence AS o3, max_occurrences AS o4, priority AS o5, is_active AS o6,
           CASE WHEN w_code IS NULL THEN task_title ELSE w_title END AS task_title,
           CASE WHEN w_code IS NULL THEN task_description ELSE w_desc END AS task_description,
           CASE WHEN w_code IS NULL THEN cadence ELSE w_cad END AS cadence,
           CASE WHEN w_code IS NULL THEN max_occurrences ELSE w_max END AS max_occurrences,
           coalesce(w_pri, priority) AS priority,
           coalesce(w_act, is_active) AS is_active
    FROM m
)
SELECT task_definition_key, task_code, task_title, task_description, cadence, max_occurrences, priority, is_active,
       created_on,
       CASE WHEN o1 IS NOT DISTINCT FROM task_title AND o2 IS NOT DISTINCT FROM task_description
                 AND o3 IS NOT DISTINCT FROM cadence AND o4 IS NOT DISTINCT FROM max_occurrences
                 AND o5 IS NOT DISTINCT FROM priority AND o6 IS NOT DISTINCT FROM is_active
            THEN updated_on ELSE TIMESTAMP '2026-02-01 00:00:00' END AS updated_on
FROM n
UNION ALL
SELECT (SELECT coalesce(max(task_definition_key), 0) FROM dim_task_definition) + row_number() OVER (ORDER BY task_code),
       task_code, task_title, task_description, cadence, max_occurrences, coalesce(priority, 'normal'),
       coalesce(is_active, true), TIMESTAMP '2026-02-01 00:00:00', TIMESTAMP '2026-02-01 00:00:00'
FROM w WHERE task_code NOT IN (SELECT task_code FROM dim_task_definition)
