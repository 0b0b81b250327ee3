-- include: _params.sql
claim_prepared AS (
  SELECT c.*,
         'v1.0' AS _pipeline_version, p.env AS _pipeline_env,
         concat_ws('', CASE WHEN NOT coalesce(length(claim_id) >= 5, false) THEN 'INVALID_CLAIM_ID;' END,
                       CASE WHEN NOT coalesce(length(patient_id) >= 5, false) THEN 'INVALID_PATIENT_ID;' END,
                       CASE WHEN NOT coalesce(length(claim_amount) > 0, false) THEN 'MISSING_CLAIM_AMOUNT;' END,
                       CASE WHEN claim_date IS NULL THEN 'MISSING_CLAIM_DATE;' END) AS _data_quality_flags,
         coalesce(TRY_CAST(regexp_replace(claim_amount, '[^0-9.]', '', 'g') AS DOUBLE), CAST(0.0 AS DOUBLE)) AS _claim_amount_numeric,
         CASE WHEN upper(claim_status) IN ('SUBMITTED', 'SUBMIT', 'NEW') THEN 'submitted'
              WHEN upper(claim_status) IN ('APPROVED', 'APPROVE', 'ACCEPTED') THEN 'approved'
              WHEN upper(claim_status) IN ('DENIED', 'DENY', 'REJECTED') THEN 'denied'
              WHEN upper(claim_status) IN ('PAID', 'PAYMENT', 'COMPLETE') THEN 'paid'
              ELSE claim_status END AS claim_status_standardized,
         (diagnosis_code IS NULL OR regexp_full_match(diagnosis_code, '[A-Z][0-9]{2}\.?[0-9A-Z]{0,4}')) AS diagnosis_code_valid,
         (procedure_code IS NULL OR regexp_full_match(procedure_code, '[0-9]{5}')) AS procedure_code_valid,
         coalesce(length(provider_id) > 0, false) AS has_provider_info,
         coalesce(length(service_location) > 0, false) AS has_service_location
  FROM claim_feed c, params p
),
claim_scored AS (
  SELECT *,
         CAST(CASE WHEN _claim_amount_numeric > 5000 THEN 3
                   WHEN diagnosis_code IS NOT NULL AND procedure_code IS NOT NULL THEN 2
                   WHEN _claim_amount_numeric > 500 THEN 1 ELSE 0 END AS INTEGER) AS claim_complexity_score,
         (CAST(claim_id IS NOT NULL AS INTEGER) + CAST(patient_id IS NOT NULL AS INTEGER)
          + CAST(claim_amount IS NOT NULL AS INTEGER) + CAST(claim_date IS NOT NULL AS INTEGER)
          + CAST(diagnosis_code IS NOT NULL OR procedure_code IS NOT NULL AS INTEGER)) / CAST(5.0 AS DOUBLE)
           AS data_completeness_score
  FROM claim_prepared
),
bronze_claims AS (
  SELECT * FROM claim_scored
  WHERE coalesce(length(claim_id) >= 5, false) AND coalesce(length(patient_id) >= 5, false)
    AND coalesce(length(claim_amount) > 0, false) AND claim_date IS NOT NULL
    AND coalesce(source_system = 'CLAIMS_SYSTEM', false)
    AND coalesce(NOT starts_with(claim_amount, '-'), false)
),
