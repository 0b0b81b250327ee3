-- Rejected landing claim rows with their ordered reason codes.
WITH
-- include: _params.sql
reasons AS (
  SELECT c.*,
         concat_ws('', CASE WHEN NOT coalesce(length(claim_id) >= 5, false) THEN 'INVALID_CLAIM_ID;' END,
                       CASE WHEN NOT coalesce(length(patient_id) >= 5, false) THEN 'INVALID_PATIENT_ID;' END,
                       CASE WHEN NOT coalesce(length(claim_amount) > 0, false) THEN 'MISSING_CLAIM_AMOUNT;' END,
                       CASE WHEN claim_date IS NULL THEN 'MISSING_CLAIM_DATE;' END,
                       CASE WHEN NOT coalesce(source_system = 'CLAIMS_SYSTEM', false) THEN 'INVALID_SOURCE_SYSTEM;' END,
                       CASE WHEN coalesce(starts_with(claim_amount, '-'), false) THEN 'NEGATIVE_CLAIM_AMOUNT;' END)
           AS _quarantine_reason
  FROM claim_feed c
)
SELECT claim_id, patient_id, claim_amount, claim_date, diagnosis_code, procedure_code, claim_status, provider_id,
       service_location, source_system, _ingested_at, _file_name, _quarantine_reason,
       p.as_of AS _quarantine_timestamp, p.env AS _pipeline_env
FROM reasons, params p
WHERE _quarantine_reason <> ''
