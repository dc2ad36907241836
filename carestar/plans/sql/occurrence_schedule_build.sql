-- New occurrences of the winning valid task changes that carry a start date.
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
), s AS (
    SELECT task_code, cadence, start_date,
           unnest(generate_series(1, CASE WHEN cadence = 'once' THEN 1 ELSE max_occurrences END)) AS i
    FROM w WHERE start_date IS NOT NULL AND coalesce(is_active, true)
)
SELECT task_code, printf('%s-OCC-%02d', task_code, i) AS occurrence_id, CAST(i AS SMALLINT) AS occurrence_index,
       CASE cadence WHEN 'daily' THEN start_date + CAST(i - 1 AS INTEGER)
                    WHEN 'weekly' THEN start_date + CAST(7 * (i - 1) AS INTEGER)
                    WHEN 'monthly' THEN CAST(start_date + to_months(CAST(i - 1 AS INTEGER)) AS DATE)
                    ELSE start_date END AS due_date,
       CAST(1 AS BIGINT) AS status_key
FROM s
WHERE printf('%s-OCC-%02d', task_code, i) NOT IN (SELECT occurrence_id FROM fact_task_occurrence)
