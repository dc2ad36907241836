-- Practitioners named on no prescription.
SELECT lower(id) AS id, identifier, name, specialty, telecom, active, created_at
FROM practitioner p
WHERE NOT EXISTS (
    SELECT 1 FROM medication_request r WHERE lower(r.practitioner_id) = lower(p.id)
)
