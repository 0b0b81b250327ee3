-- include: _silver_claims.sql
-- include: _silver_events.sql
per_instant AS (
  SELECT patient_id, effective_date,
         struct_pack(mrn, age_years, sex, region, bmi, smoker, children, charges, insurance_plan,
                     coverage_start_date, patient_risk_category) AS v
  FROM (
    SELECT *, row_number() OVER (
                PARTITION BY patient_id, effective_date
                ORDER BY mrn DESC NULLS LAST, age_years DESC NULLS LAST, sex DESC NULLS LAST, region DESC NULLS LAST,
                         bmi DESC NULLS LAST, smoker DESC NULLS LAST, children DESC NULLS LAST, charges DESC NULLS LAST,
                         insurance_plan DESC NULLS LAST, coverage_start_date DESC NULLS LAST,
                         patient_risk_category DESC NULLS LAST) AS __rn
    FROM silver_patients) x
  WHERE __rn = 1
),
versions AS (
  SELECT patient_id, v, effective_date AS effective_from
  FROM (SELECT *, lag(v) OVER (PARTITION BY patient_id ORDER BY effective_date) AS prev FROM per_instant)
  WHERE prev IS NULL OR v IS DISTINCT FROM prev
),
gold_patients AS (
  SELECT patient_id, v.mrn, v.age_years, v.sex, v.region, v.bmi, v.smoker, v.children, v.charges, v.insurance_plan,
         v.coverage_start_date, v.patient_risk_category, effective_from,
         lead(effective_from) OVER (PARTITION BY patient_id ORDER BY effective_from) AS effective_to,
         lead(effective_from) OVER (PARTITION BY patient_id ORDER BY effective_from) IS NULL AS is_current
  FROM versions
),
gold_claims AS (
  SELECT claim_id, patient_id, claim_amount, claim_date, diagnosis_code, procedure_code, claim_status, claim_category,
         provider_id, service_location, strftime(claim_date, '%Y-%m') AS claim_month,
         CAST(year(claim_date) AS INTEGER) AS claim_year
  FROM silver_claims WHERE patient_id IN (SELECT patient_id FROM gold_patients)
),
gold_events AS (
  SELECT event_id, patient_id, event_date, event_type, medical_provider, event_category, event_details,
         clinical_results, strftime(event_date, '%Y-%m') AS event_month, CAST(year(event_date) AS INTEGER) AS event_year
  FROM silver_events WHERE patient_id IN (SELECT patient_id FROM gold_patients)
),
