-- Visits per visiting patient, rounded half away from zero to two decimals.
SELECT CAST((200 * count(*) + count(DISTINCT lower(patient_id)))
            // NULLIF(2 * count(DISTINCT lower(patient_id)), 0) AS DOUBLE) / 100 AS average_num_encounter
FROM encounter
