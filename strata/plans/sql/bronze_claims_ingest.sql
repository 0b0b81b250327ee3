-- Bronze claims with parsed amounts, standard statuses, code checks and scores; failing rows dropped.
WITH
-- include: _bronze_claims.sql
result AS (
  SELECT claim_id, patient_id, claim_amount, claim_date, diagnosis_code, procedure_code, claim_status, provider_id,
         service_location, source_system, _ingested_at, _file_name, _pipeline_version, _pipeline_env,
         _data_quality_flags, _claim_amount_numeric, claim_status_standardized, diagnosis_code_valid,
         procedure_code_valid, has_provider_info, has_service_location, claim_complexity_score, data_completeness_score
  FROM bronze_claims
)
SELECT * FROM result
