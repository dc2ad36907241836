WITH log AS (
  SELECT l.*, CAST(changed_at AS DATE) AS day, t.priority
  FROM fact_status_change l LEFT JOIN dim_task_definition t ON t.task_definition_key = l.task_definition_key),
days AS (SELECT CAST(unnest(generate_series(min(day), max(day), INTERVAL 1 DAY)) AS DATE) AS day FROM log),
priorities AS (SELECT DISTINCT priority FROM log),
day_ends AS (
  SELECT * FROM log QUALIFY row_number() OVER (PARTITION BY occurrence_key, day ORDER BY changed_at DESC, change_key DESC) = 1),
stays AS (SELECT *, lead(day) OVER (PARTITION BY occurrence_key ORDER BY day) AS left_on FROM day_ends)
SELECT d.day, p.priority,
  count(*) FILTER (WHERE s.to_status_key = 1) AS not_started,
  count(*) FILTER (WHERE s.to_status_key = 2) AS in_progress,
  count(*) FILTER (WHERE s.to_status_key = 3) AS completed,
  count(s.occurrence_key) AS total
FROM days d CROSS JOIN priorities p
LEFT JOIN stays s ON s.priority IS NOT DISTINCT FROM p.priority AND s.day <= d.day AND (s.left_on IS NULL OR d.day < s.left_on)
GROUP BY d.day, p.priority
