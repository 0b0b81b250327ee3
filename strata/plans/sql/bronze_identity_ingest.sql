-- Validated identity records, exact repeats kept once, stamped, payload hashed and flattened.
WITH
-- include: _identity.sql
hashed AS (
  SELECT f.*,
         CASE WHEN identity_resolution_data IS NOT NULL THEN sha256('{' || concat_ws(',',
           CASE WHEN data_patient_id IS NOT NULL THEN '"patient_id":' || to_json(data_patient_id) END,
           CASE WHEN data_medical_record_number IS NOT NULL THEN '"medical_record_number":' || to_json(data_medical_record_number) END,
           CASE WHEN data_diagnosis_code IS NOT NULL THEN '"diagnosis_code":' || to_json(data_diagnosis_code) END,
           CASE WHEN data_care_provider IS NOT NULL THEN '"care_provider":' || to_json(data_care_provider) END,
           CASE WHEN data_clinical_outcome_score IS NOT NULL THEN '"clinical_outcome_score":' || to_json(data_clinical_outcome_score) END,
           CASE WHEN data_emergency_visit IS NOT NULL THEN '"emergency_visit":' || to_json(data_emergency_visit) END,
           CASE WHEN data_readmission_risk IS NOT NULL THEN '"readmission_risk":' || to_json(data_readmission_risk) END,
           CASE WHEN data_care_gap_days IS NOT NULL THEN '"care_gap_days":' || to_json(data_care_gap_days) END,
           CASE WHEN data_medication_adherence IS NOT NULL THEN '"medication_adherence":' || to_json(data_medication_adherence) END
         ) || '}') END AS identity_resolution_hash
  FROM identity_flat f
)
SELECT identity_resolution_id, entity_id, entity_type, identity_resolution_type, data_patient_id,
       data_medical_record_number, data_diagnosis_code, data_care_provider, data_clinical_outcome_score,
       data_emergency_visit, data_readmission_risk, data_care_gap_days, data_medication_adherence, confidence_score,
       effective_from, effective_to, source_system, p.as_of AS ingested_at, effective_from AS version,
       identity_resolution_hash, p.env AS _pipeline_env
FROM hashed, params p
