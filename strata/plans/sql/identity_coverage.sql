-- Share of distinct silver patients with a resolved identity.
WITH
-- include: _silver_patients.sql
-- include: _identity.sql
ids AS (SELECT DISTINCT patient_id FROM silver_patients),
counts AS (
  SELECT count(*) AS patients,
         count_if(patient_id IN (SELECT data_patient_id FROM identity_resolved WHERE data_patient_id IS NOT NULL)) AS covered
  FROM ids
)
SELECT CAST(patients AS BIGINT) AS patients, CAST(covered AS BIGINT) AS covered,
       CASE WHEN patients > 0 THEN 100.0 * covered / patients END AS coverage_rate, 98.0 AS target,
       CASE WHEN patients > 0 THEN 100.0 * covered / patients END >= 98.0 AS meets_target
FROM counts
