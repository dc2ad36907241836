-- Every day of the years that a date key of the task star names, built on 1 February 2026.
WITH k AS (
    SELECT unnest([assigned_date_key, due_date_key, completed_date_key]) AS k FROM fact_task_occurrence
    UNION ALL SELECT change_date_key FROM fact_status_change
), y AS (
    SELECT min(year(d)) AS first, max(year(d)) AS last FROM (SELECT try_strptime(k::VARCHAR, '%Y%m%d') AS d FROM k)
), days AS (
    SELECT unnest(generate_series(make_date(first, 1, 1)::TIMESTAMP, make_date(last, 12, 31)::TIMESTAMP, INTERVAL 1 DAY))::DATE AS d FROM y
)
SELECT strftime(d, '%Y%m%d')::INTEGER AS date_key, d AS full_date, dayofweek(d) + 1 AS day_of_week, dayname(d) AS day_name,
       day(d) AS day_of_month, dayofyear(d) AS day_of_year, (dayofyear(d) + dayofweek(date_trunc('year', d)) - 1) // 7 + 1 AS week_of_year,
       month(d) AS month_number, monthname(d) AS month_name, quarter(d) AS quarter, year(d) AS year, dayofweek(d) IN (0, 6) AS is_weekend,
       false AS is_holiday, NULL AS fiscal_year, NULL AS fiscal_quarter, TIMESTAMP '2026-02-01' AS created_on, TIMESTAMP '2026-02-01' AS updated_on
FROM days
