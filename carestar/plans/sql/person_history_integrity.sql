-- People breaking the versioned-dimension rules; overlaps found by comparing every pair of versions.
SELECT person_id, 'multiple_current' AS rule FROM dim_person GROUP BY person_id
HAVING count(*) FILTER (WHERE is_current) > 1
UNION
SELECT person_id, 'no_current' FROM dim_person GROUP BY person_id HAVING count(*) FILTER (WHERE is_current) = 0
UNION
SELECT a.person_id, 'overlap' FROM dim_person a JOIN dim_person b
  ON a.person_id = b.person_id AND a.person_key <> b.person_key
 AND greatest(a.effective_date, b.effective_date) <= least(a.expiry_date, b.expiry_date)
UNION
SELECT person_id, 'bad_range' FROM dim_person WHERE expiry_date < effective_date
UNION
SELECT person_id, 'open_not_current' FROM dim_person
WHERE (expiry_date = DATE '9999-12-31' AND NOT is_current) OR (is_current AND expiry_date <> DATE '9999-12-31')
