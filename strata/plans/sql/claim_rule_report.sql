-- Pass and fail counts of every bronze claim rule over the landing rows.
WITH judged AS (
  SELECT coalesce(length(claim_id) >= 5, false) AS valid_claim_id,
         coalesce(length(patient_id) >= 5, false) AS valid_patient_reference,
         coalesce(length(claim_amount) > 0, false) AS valid_claim_amount,
         claim_date IS NOT NULL AS valid_claim_date,
         coalesce(source_system = 'CLAIMS_SYSTEM', false) AS valid_source_system,
         coalesce(NOT starts_with(claim_amount, '-'), false) AS no_negative_amounts,
         coalesce(CASE WHEN regexp_full_match(trim(claim_amount), '[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)')
                       THEN CAST(trim(claim_amount) AS DOUBLE) END BETWEEN 0 AND 100000, false) AS reasonable_claim_amounts,
         coalesce(claim_date >= '2022-01-01', false) AS recent_claims,
         (diagnosis_code IS NULL OR length(diagnosis_code) >= 3) AS valid_diagnosis_format,
         (procedure_code IS NULL OR length(procedure_code) = 5) AS valid_procedure_format
  FROM claim_feed
),
unpivoted AS (
  UNPIVOT judged ON valid_claim_id, valid_patient_reference, valid_claim_amount, valid_claim_date,
                    valid_source_system, no_negative_amounts, reasonable_claim_amounts, recent_claims,
                    valid_diagnosis_format, valid_procedure_format
  INTO NAME rule VALUE ok
)
SELECT rule,
       CASE WHEN rule IN ('reasonable_claim_amounts', 'recent_claims', 'valid_diagnosis_format', 'valid_procedure_format')
            THEN 'warn' ELSE 'drop' END AS action,
       CAST(count_if(ok) AS BIGINT) AS passed, CAST(count_if(NOT ok) AS BIGINT) AS failed
FROM unpivoted GROUP BY rule
