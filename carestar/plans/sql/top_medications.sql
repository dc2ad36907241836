-- The three most prescribed names as stored; ties by name.
SELECT medication_name
FROM medication_request
GROUP BY medication_name
ORDER BY count(*) DESC, medication_name ASC
LIMIT 3
