-- Versioned person dimension after merging the change feed (now = 2026-02-01), replayed per person in date order.
WITH RECURSIVE ch AS (
    SELECT DISTINCT * FROM person_change
), win AS (
    SELECT * FROM (
        SELECT *, row_number() OVER (PARTITION BY person_id, effective_date
                                     ORDER BY first_name DESC NULLS LAST, last_name DESC NULLS LAST,
                                              email DESC NULLS LAST, department DESC NULLS LAST,
                                              role_title DESC NULLS LAST, person_status DESC NULLS LAST) AS rn
        FROM ch
    ) WHERE rn = 1
), tl AS (
    SELECT s.person_key, s.person_id, s.effective_date,
           CASE WHEN w.person_id IS NULL THEN s.first_name ELSE w.first_name END AS first_name,
           CASE WHEN w.person_id IS NULL THEN s.last_name ELSE w.last_name END AS last_name,
           CASE WHEN w.person_id IS NULL THEN s.email ELSE w.email END AS email,
           CASE WHEN w.person_id IS NULL THEN s.department ELSE w.department END AS department,
           CASE WHEN w.person_id IS NULL THEN s.role_title ELSE w.role_title END AS role_title,
           CASE WHEN w.person_id IS NULL THEN s.person_status ELSE w.person_status END AS person_status,
           true AS stored, s.created_on, s.updated_on,
           s.first_name AS o1, s.last_name AS o2, s.email AS o3, s.department AS o4, s.role_title AS o5,
           s.person_status AS o6, s.expiry_date AS o7, s.is_current AS o8
    FROM dim_person s LEFT JOIN win w ON w.person_id = s.person_id AND w.effective_date = s.effective_date
    UNION ALL
    SELECT CAST(NULL AS BIGINT), w.person_id, w.effective_date, w.first_name, w.last_name, w.email, w.department,
           w.role_title, w.person_status, false, NULL, NULL, NULL, NULL, NULL, NULL, NULL, NULL, NULL, NULL
    FROM win w
    WHERE NOT EXISTS (SELECT 1 FROM dim_person s WHERE s.person_id = w.person_id AND s.effective_date = w.effective_date)
), numbered AS (
    SELECT *, row_number() OVER (PARTITION BY person_id ORDER BY effective_date, stored DESC) AS n FROM tl
), rec AS (
    SELECT person_id, n, true AS keep, first_name AS s1, last_name AS s2, email AS s3, department AS s4,
           role_title AS s5, person_status AS s6
    FROM numbered WHERE n = 1
    UNION ALL
    SELECT x.person_id, x.n, k.keep,
           CASE WHEN k.keep THEN x.first_name ELSE r.s1 END, CASE WHEN k.keep THEN x.last_name ELSE r.s2 END,
           CASE WHEN k.keep THEN x.email ELSE r.s3 END, CASE WHEN k.keep THEN x.department ELSE r.s4 END,
           CASE WHEN k.keep THEN x.role_title ELSE r.s5 END, CASE WHEN k.keep THEN x.person_status ELSE r.s6 END
    FROM rec r
    JOIN numbered x ON x.person_id = r.person_id AND x.n = r.n + 1
    CROSS JOIN LATERAL (SELECT x.stored OR NOT (x.first_name IS NOT DISTINCT FROM r.s1
                                              AND x.last_name IS NOT DISTINCT FROM r.s2
                                              AND x.email IS NOT DISTINCT FROM r.s3
                                              AND x.department IS NOT DISTINCT FROM r.s4
                                              AND x.role_title IS NOT DISTINCT FROM r.s5
                                              AND x.person_status IS NOT DISTINCT FROM r.s6) AS keep) k
), kept AS (
    SELECT x.* FROM numbered x JOIN rec r ON r.person_id = x.person_id AND r.n = x.n WHERE r.keep
), fin AS (
    SELECT *, lead(effective_date) OVER (PARTITION BY person_id ORDER BY effective_date) AS nx FROM kept
), dated AS (
    SELECT *, coalesce(CAST(nx - 1 AS DATE), DATE '9999-12-31') AS expiry_date, nx IS NULL AS is_current FROM fin
)
SELECT coalesce(person_key, (SELECT max(person_key) FROM dim_person)
                            + row_number() OVER (PARTITION BY stored ORDER BY person_id, effective_date)) AS person_key,
       person_id, first_name, last_name, email, department, role_title, person_status, effective_date, expiry_date,
       is_current,
       CASE WHEN stored THEN created_on ELSE TIMESTAMP '2026-02-01 00:00:00' END AS created_on,
       CASE WHEN NOT stored THEN TIMESTAMP '2026-02-01 00:00:00'
            WHEN first_name IS NOT DISTINCT FROM o1 AND last_name IS NOT DISTINCT FROM o2
                 AND email IS NOT DISTINCT FROM o3 AND department IS NOT DISTINCT FROM o4
                 AND role_title IS NOT DISTINCT FROM o5 AND person_status IS NOT DISTINCT FROM o6
                 AND expiry_date IS NOT DISTINCT FROM o7 AND is_current IS NOT DISTINCT FROM o8 THEN updated_on
            ELSE TIMESTAMP '2026-02-01 00:00:00' END AS updated_on
FROM dated
