-- Rejected landing patient rows with their ordered reason codes.
WITH
-- include: _params.sql
hashed AS (
  SELECT f.* EXCLUDE (ssn),
         CASE WHEN f.ssn IS NOT NULL AND length(f.ssn) > 0 THEN sha256(f.ssn || p.salt) END AS ssn_hash
  FROM patient_feed f, params p
),
reasons AS (
  SELECT h.*,
         concat_ws('',
           CASE WHEN NOT coalesce(patient_id IS NOT NULL AND length(patient_id) >= 5, false) THEN 'INVALID_PATIENT_ID;' END,
           CASE WHEN coalesce(contains(upper(first_name), 'TEST'), false) OR coalesce(contains(upper(last_name), 'TEST'), false)
                THEN 'TEST_PATIENT;' END,
           CASE WHEN NOT coalesce(source_system = 'EHR_SYSTEM', false) THEN 'INVALID_SOURCE_SYSTEM;' END,
           CASE WHEN effective_date IS NULL THEN 'MISSING_EFFECTIVE_DATE;' END,
           CASE WHEN ssn_hash IS NULL THEN 'MISSING_SSN;' END,
           CASE WHEN first_name IS NULL OR last_name IS NULL THEN 'MISSING_NAME;' END) AS _quarantine_reason
  FROM hashed h
)
SELECT patient_id, mrn, first_name, last_name, date_of_birth, gender, address_line1, city, state, zip_code,
       phone, email, insurance_id, primary_care_provider, emergency_contact_name, emergency_contact_phone,
       source_system, effective_date, created_at, _ingested_at, _file_name, ssn_hash, _quarantine_reason,
       p.as_of AS _quarantine_timestamp, p.env AS _pipeline_env
FROM reasons, params p
WHERE _quarantine_reason <> ''
