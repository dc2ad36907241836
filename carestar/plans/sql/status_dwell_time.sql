-- Whole seconds per occurrence and status over closed stays.
WITH s AS (
    SELECT occurrence_key, to_status_key, changed_at,
           lead(changed_at) OVER (PARTITION BY occurrence_key ORDER BY changed_at, change_key) AS nx
    FROM fact_status_change
)
SELECT occurrence_key, to_status_key AS status_key,
       CAST(sum((epoch_us(nx) - epoch_us(changed_at)) // 1000000) AS BIGINT) AS seconds,
       CAST(count(*) AS BIGINT) AS stays
FROM s WHERE nx IS NOT NULL
GROUP BY 1, 2
