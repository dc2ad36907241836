-- Log rows breaking the chain rules of their occurrence's ordered transitions.
WITH s AS (
    SELECT *, row_number() OVER w AS rn, lag(to_status_key) OVER w AS prev_to
    FROM fact_status_change WINDOW w AS (PARTITION BY occurrence_key ORDER BY changed_at, change_key)
)
SELECT occurrence_key, change_key, 'first_has_from' AS rule FROM s WHERE rn = 1 AND from_status_key IS NOT NULL
UNION ALL
SELECT occurrence_key, change_key, 'missing_from' FROM s WHERE rn > 1 AND from_status_key IS NULL
UNION ALL
SELECT occurrence_key, change_key, 'broken_chain' FROM s WHERE rn > 1 AND from_status_key <> prev_to
UNION ALL
SELECT occurrence_key, change_key, 'self_transition' FROM s WHERE from_status_key = to_status_key
UNION ALL
SELECT a.occurrence_key, a.change_key, 'after_terminal' FROM fact_status_change a
WHERE EXISTS (
    SELECT 1 FROM fact_status_change b
    WHERE b.occurrence_key = a.occurrence_key AND b.to_status_key = 3
      AND (b.changed_at < a.changed_at OR (b.changed_at = a.changed_at AND b.change_key < a.change_key))
)
