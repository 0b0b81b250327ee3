-- Bronze claims whose patient is unknown to bronze patients.
WITH
-- include: _bronze_patients.sql
-- include: _bronze_claims.sql
result AS (
  SELECT claim_id, patient_id, claim_date, _file_name FROM bronze_claims c
  WHERE NOT EXISTS (SELECT 1 FROM bronze_patients p WHERE p.patient_id = c.patient_id)
)
SELECT * FROM result
