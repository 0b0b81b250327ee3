-- Each gold claim with the patient version valid at 00:00 UTC of its claim date.
WITH
-- include: _gold.sql
result AS (
  SELECT c.claim_id, c.patient_id, c.claim_date, c.claim_amount, g.effective_from AS version_from,
         g.insurance_plan, g.region, g.patient_risk_category
  FROM gold_claims c LEFT JOIN gold_patients g
    ON g.patient_id = c.patient_id
   AND g.effective_from <= CAST(c.claim_date AS TIMESTAMPTZ)
   AND (g.effective_to IS NULL OR g.effective_to > CAST(c.claim_date AS TIMESTAMPTZ))
)
SELECT * FROM result
