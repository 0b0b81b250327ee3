-- include: _silver_patients.sql
-- include: _bronze_claims.sql
claim_shaped AS (
  SELECT claim_id, patient_id, _claim_amount_numeric AS claim_amount,
         CASE WHEN regexp_matches(claim_date, '^[0-9]{4}-[0-9]{2}-[0-9]{2}$')
              THEN CAST(try_strptime(claim_date, '%Y-%m-%d') AS DATE) END AS claim_date,
         diagnosis_code, procedure_code, claim_status_standardized AS claim_status,
         CASE claim_complexity_score WHEN 0 THEN 'basic' WHEN 1 THEN 'medium_cost' WHEN 2 THEN 'coded'
                                     WHEN 3 THEN 'high_cost' END AS claim_category,
         provider_id, service_location, p.as_of AS processed_at, _ingested_at, _file_name, diagnosis_code_valid
  FROM bronze_claims, params p
),
claim_latest AS (
  SELECT * FROM (
    SELECT *, row_number() OVER (PARTITION BY claim_id ORDER BY _ingested_at DESC, _file_name DESC NULLS LAST,
                                 claim_id, patient_id NULLS LAST, claim_amount NULLS LAST, claim_date NULLS LAST,
                                 diagnosis_code NULLS LAST, procedure_code NULLS LAST, claim_status NULLS LAST,
                                 claim_category NULLS LAST, provider_id NULLS LAST, service_location NULLS LAST) AS __rn
    FROM claim_shaped) WHERE __rn = 1
),
silver_claims AS (
  SELECT claim_id, patient_id, claim_amount, claim_date, diagnosis_code, procedure_code, claim_status,
         claim_category, provider_id, service_location, processed_at
  FROM claim_latest
  WHERE coalesce(claim_amount > 0 AND claim_amount < 1000000, false)
    AND coalesce(claim_status IN ('submitted', 'approved', 'denied', 'paid', 'pending'), false)
    AND coalesce(diagnosis_code_valid, false)
    AND patient_id IN (SELECT patient_id FROM silver_patients)
),
