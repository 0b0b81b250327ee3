-- Pass and fail counts of every silver claim rule over the latest delivery of each bronze claim.
WITH
-- include: _silver_claims.sql
judged AS (
  SELECT coalesce(claim_amount > 0 AND claim_amount < 1000000, false) AS valid_claim_amount,
         coalesce(claim_status IN ('submitted', 'approved', 'denied', 'paid', 'pending'), false) AS valid_claim_status,
         coalesce(diagnosis_code_valid, false) AS valid_diagnosis_code,
         coalesce(patient_id IN (SELECT patient_id FROM silver_patients), false) AS known_patient
  FROM claim_latest
),
unpivoted AS (
  UNPIVOT judged ON valid_claim_amount, valid_claim_status, valid_diagnosis_code, known_patient INTO NAME rule VALUE ok
)
SELECT rule, 'drop' AS action, CAST(count_if(ok) AS BIGINT) AS passed, CAST(count_if(NOT ok) AS BIGINT) AS failed
FROM unpivoted GROUP BY rule
