-- One row per prescription of a patient who has no visit.
SELECT lower(p.id) AS id, p.identifier, p.name, p.gender, p.birth_date, p.address, p.telecom, p.active, p.created_at,
       lower(r.id) AS rx_id, lower(r.patient_id) AS rx_patient_id, lower(r.practitioner_id) AS rx_practitioner_id,
       r.medication_name AS rx_medication_name, r.dosage AS rx_dosage, r.status AS rx_status,
       r.created_at AS rx_created_at
FROM patient p
JOIN medication_request r ON lower(r.patient_id) = lower(p.id)
WHERE NOT EXISTS (SELECT 1 FROM encounter e WHERE lower(e.patient_id) = lower(p.id))
