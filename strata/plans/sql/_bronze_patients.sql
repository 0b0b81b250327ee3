-- include: _params.sql
patient_hashed AS (
  SELECT f.*,
         CASE WHEN f.ssn IS NOT NULL AND length(f.ssn) > 0 THEN sha256(f.ssn || p.salt) END AS ssn_hash
  FROM patient_feed f, params p
),
patient_prepared AS (
  SELECT patient_id, mrn, first_name, last_name, date_of_birth,
         CASE WHEN upper(gender) IN ('M', 'MALE') THEN 'Male'
              WHEN upper(gender) IN ('F', 'FEMALE') THEN 'Female' ELSE gender END AS gender,
         address_line1, city, state, zip_code, phone, email, insurance_id, primary_care_provider,
         emergency_contact_name, emergency_contact_phone, source_system,
         CASE WHEN h.effective_date > p.as_of THEN p.as_of ELSE h.effective_date END AS effective_date,
         created_at, _ingested_at, _file_name, ssn_hash,
         concat_ws('', CASE WHEN patient_id IS NULL THEN 'MISSING_PATIENT_ID;' END,
                       CASE WHEN first_name IS NULL THEN 'MISSING_FIRST_NAME;' END,
                       CASE WHEN last_name IS NULL THEN 'MISSING_LAST_NAME;' END,
                       CASE WHEN date_of_birth IS NULL THEN 'MISSING_DOB;' END) AS _data_quality_flags,
         (emergency_contact_name IS NOT NULL AND emergency_contact_phone IS NOT NULL) AS emergency_contact_complete,
         primary_care_provider IS NOT NULL AS has_primary_care_provider,
         insurance_id IS NOT NULL AS has_insurance_info,
         'v1.0' AS _pipeline_version, p.env AS _pipeline_env
  FROM patient_hashed h, params p
),
bronze_patients AS (
  SELECT * FROM patient_prepared
  WHERE coalesce(patient_id IS NOT NULL AND length(patient_id) >= 5, false)
    AND coalesce(first_name IS NOT NULL AND last_name IS NOT NULL
                 AND NOT contains(upper(first_name), 'TEST') AND NOT contains(upper(last_name), 'TEST'), false)
    AND ssn_hash IS NOT NULL
    AND coalesce(source_system = 'EHR_SYSTEM', false)
    AND effective_date IS NOT NULL
),
