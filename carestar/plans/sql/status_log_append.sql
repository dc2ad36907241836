-- New transitions from raw events, replayed one event at a time by a recursive state machine.
WITH RECURSIVE ev AS (
    SELECT DISTINCT ON (event_id) * FROM status_event ORDER BY event_id
), g AS (
    SELECT ev.*, o.occurrence_key, o.task_definition_key,
           CASE lower(trim(ev.status_code)) WHEN 'not_started' THEN 1 WHEN 'in_progress' THEN 2
                                            WHEN 'completed' THEN 3 END AS to_key
    FROM ev JOIN fact_task_occurrence o ON o.occurrence_id = ev.occurrence_id
), last AS (
    SELECT occurrence_key, changed_at AS seed_at, to_status_key AS seed_status FROM (
        SELECT *, row_number() OVER (PARTITION BY occurrence_key ORDER BY changed_at DESC, change_key DESC) AS rn
        FROM fact_status_change
    ) WHERE rn = 1
), f AS (
    SELECT g.* FROM g LEFT JOIN last ON last.occurrence_key = g.occurrence_key
    WHERE g.to_key IS NOT NULL AND (last.seed_at IS NULL OR g.changed_at > last.seed_at)
), numbered AS (
    SELECT f.*, row_number() OVER (PARTITION BY occurrence_key ORDER BY changed_at, event_id) AS n FROM f
), rec AS (
    SELECT q.occurrence_key, CAST(0 AS BIGINT) AS n, l.seed_status AS state, coalesce(l.seed_status = 3, false) AS done,
           CAST(NULL AS BIGINT) AS event_id, CAST(NULL AS BIGINT) AS from_key, false AS keep
    FROM (SELECT DISTINCT occurrence_key FROM f) q LEFT JOIN last l ON l.occurrence_key = q.occurrence_key
    UNION ALL
    SELECT r.occurrence_key, r.n + 1,
           CASE WHEN NOT r.done AND (r.state IS NULL OR r.state <> x.to_key) THEN x.to_key ELSE r.state END,
           r.done OR (NOT r.done AND (r.state IS NULL OR r.state <> x.to_key) AND x.to_key = 3),
           x.event_id, r.state,
           NOT r.done AND (r.state IS NULL OR r.state <> x.to_key)
    FROM rec r JOIN numbered x ON x.occurrence_key = r.occurrence_key AND x.n = r.n + 1
), who AS (
    SELECT f.event_id, max(p.person_key) AS pk
    FROM f JOIN dim_person p ON p.person_id = f.person_id
                           AND CAST(f.changed_at AS DATE) BETWEEN p.effective_date AND p.expiry_date
    GROUP BY 1
)
SELECT f.event_id, f.occurrence_key, f.task_definition_key, who.pk AS changed_by_person_key,
       CAST(rec.from_key AS BIGINT) AS from_status_key, CAST(f.to_key AS BIGINT) AS to_status_key,
       CAST(strftime(f.changed_at, '%Y%m%d') AS INTEGER) AS change_date_key, f.changed_at, f.change_reason
FROM rec JOIN f ON f.event_id = rec.event_id
LEFT JOIN who ON who.event_id = f.event_id
WHERE rec.keep
