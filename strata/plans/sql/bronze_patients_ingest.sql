-- Bronze patient rows: SSN hashed, gaps flagged, gender standardised, future dates capped, failing rows dropped.
WITH
-- include: _bronze_patients.sql
result AS (
  SELECT patient_id, mrn, first_name, last_name, date_of_birth, gender, address_line1, city, state, zip_code,
         phone, email, insurance_id, primary_care_provider, emergency_contact_name, emergency_contact_phone,
         source_system, effective_date, created_at, _ingested_at, _file_name, ssn_hash, _data_quality_flags,
         emergency_contact_complete, has_primary_care_provider, has_insurance_info, _pipeline_version, _pipeline_env
  FROM bronze_patients
)
SELECT * FROM result
