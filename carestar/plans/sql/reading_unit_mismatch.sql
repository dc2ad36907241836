-- Distinct readings whose unit differs from their type's standard unit, per type and unit.
WITH std(t, u) AS (
    VALUES ('blood glucose', 'mg/dL'), ('blood pressure', 'mmHg'), ('body weight', 'kg'), ('heart rate', 'bpm'),
           ('oxygen saturation', '%'), ('respiratory rate', '/min'), ('temperature', '°C')
), d AS (
    SELECT DISTINCT lower(id) AS id, lower(trim(type)) AS t, unit, lower(patient_id) AS pid FROM observation
)
SELECT d.t AS observation_type, d.unit, std.u AS expected_unit, CAST(count(*) AS BIGINT) AS readings,
       CAST(count(DISTINCT d.pid) AS BIGINT) AS patients
FROM d JOIN std ON std.t = d.t
WHERE d.unit IS NOT NULL AND d.unit <> std.u
GROUP BY 1, 2, 3
