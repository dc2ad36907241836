-- Logged transitions per (from, to) pair.
SELECT from_status_key, to_status_key, CAST(count(*) AS BIGINT) AS transitions,
       CAST(count(DISTINCT occurrence_key) AS BIGINT) AS occurrences
FROM fact_status_change
GROUP BY 1, 2
