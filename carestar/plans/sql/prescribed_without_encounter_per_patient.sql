-- Patients with a prescription and no visit, once each.
SELECT lower(p.id) AS id, p.identifier, p.name, p.gender, p.birth_date, p.address, p.telecom, p.active, p.created_at
FROM patient p
WHERE EXISTS (SELECT 1 FROM medication_request r WHERE lower(r.patient_id) = lower(p.id))
  AND NOT EXISTS (SELECT 1 FROM encounter e WHERE lower(e.patient_id) = lower(p.id))
