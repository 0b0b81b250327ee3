-- include: _bronze_patients.sql
patient_dob AS (
  SELECT b.*,
         CASE WHEN regexp_matches(date_of_birth, '^[0-9]{4}-[0-9]{2}-[0-9]{2}$')
              THEN CAST(try_strptime(date_of_birth, '%Y-%m-%d') AS DATE) END AS __dob
  FROM bronze_patients b
),
patient_age AS (
  SELECT d.*,
         CAST(floor(CAST(date_diff('day', __dob, p.as_of_date) AS DOUBLE) / CAST(365.25 AS DOUBLE)) AS INTEGER) AS __raw_age
  FROM patient_dob d, params p
),
patient_deid AS (
  SELECT a.* EXCLUDE (zip_code),
         CASE WHEN __raw_age >= 89 THEN 90 ELSE __raw_age END AS age_years,
         CASE WHEN (CASE WHEN __raw_age >= 89 THEN 90 ELSE __raw_age END) = 90
              THEN regexp_replace(zip_code, '[0-9]{2}$', '00') ELSE zip_code END AS zip_code,
         CASE WHEN upper(gender) IN ('M', 'MALE', 'MAN') THEN 'M'
              WHEN upper(gender) IN ('F', 'FEMALE', 'WOMAN') THEN 'F' ELSE 'U' END AS sex,
         CASE WHEN state IN ('CT', 'MA', 'ME', 'NH', 'NJ', 'NY', 'PA', 'RI', 'VT') THEN 'NORTHEAST'
              WHEN state IN ('AK', 'ID', 'MT', 'OR', 'WA', 'WY') THEN 'NORTHWEST'
              WHEN state IN ('AL', 'FL', 'GA', 'KY', 'LA', 'MS', 'NC', 'SC', 'TN', 'VA') THEN 'SOUTHEAST'
              WHEN state IN ('AZ', 'CA', 'CO', 'NM', 'NV', 'TX', 'UT') THEN 'SOUTHWEST'
              ELSE 'OTHER' END AS region
  FROM patient_age a
),
patient_profile AS (
  SELECT d.*,
         CASE WHEN age_years IS NOT NULL THEN CAST(28.0 AS DOUBLE) + CAST(0.1 AS DOUBLE) * (age_years - 45)
                                              + CAST(0.5 AS DOUBLE) * (age_years % 7) END AS bmi,
         coalesce(age_years BETWEEN 25 AND 50 AND age_years % 4 = 0, false) AS smoker,
         CAST(CASE WHEN age_years IS NULL THEN 1 WHEN age_years < 25 THEN 0
                   WHEN age_years <= 40 THEN CASE WHEN age_years % 3 = 0 THEN 2 ELSE 1 END
                   ELSE CASE WHEN age_years % 5 = 0 THEN 3 ELSE 2 END END AS INTEGER) AS children,
         CASE WHEN regexp_matches(right(patient_id, 1), '^[0-9]$') THEN CAST(right(patient_id, 1) AS INTEGER) END AS __digit
  FROM patient_deid d
),
patient_charges AS (
  SELECT pr.*,
         CAST(2000.0 AS DOUBLE) * (1 + CAST(age_years - 30 AS DOUBLE) / CAST(100 AS DOUBLE))
           * CASE WHEN bmi > 30 THEN CAST(1.2 AS DOUBLE) ELSE CAST(1.0 AS DOUBLE) END
           * CASE WHEN smoker THEN CAST(1.5 AS DOUBLE) ELSE CAST(1.0 AS DOUBLE) END
           * CASE WHEN region = 'NORTHEAST' THEN CAST(1.2 AS DOUBLE) ELSE CAST(1.0 AS DOUBLE) END
           * (CAST(0.8 AS DOUBLE) + CAST(0.1 AS DOUBLE) * (__digit % 5)) AS charges
  FROM patient_profile pr
),
patient_plan AS (
  SELECT c.*,
         CASE WHEN age_years >= 65 THEN 'Medicare' WHEN charges < 1500 THEN 'Medicaid'
              WHEN charges > 5000 THEN 'PPO' WHEN region = 'SOUTHWEST' THEN 'HMO' ELSE 'PPO' END AS insurance_plan
  FROM patient_charges c
),
patient_risk AS (
  SELECT pl.*,
         CASE WHEN insurance_plan = 'Medicare' THEN DATE '2022-01-01' ELSE DATE '2023-01-01' END AS coverage_start_date,
         CASE WHEN age_years >= 75 THEN 'HIGH_RISK_AGE'
              WHEN bmi > 35 AND smoker THEN 'HIGH_RISK_LIFESTYLE'
              WHEN emergency_contact_name IS NULL THEN 'HIGH_RISK_SOCIAL'
              WHEN age_years BETWEEN 65 AND 74 THEN 'MODERATE_RISK_AGE'
              WHEN bmi > 30 THEN 'MODERATE_RISK_LIFESTYLE'
              ELSE 'STANDARD_RISK' END AS patient_risk_category,
         (15 * CAST(patient_id IS NOT NULL AS INTEGER)
          + 15 * CAST(coalesce(length(first_name) > 0, false) AS INTEGER)
          + 15 * CAST(coalesce(length(last_name) > 0, false) AS INTEGER)
          + 15 * CAST(date_of_birth IS NOT NULL AS INTEGER)
          + 10 * CAST(mrn IS NOT NULL AS INTEGER) + 10 * CAST(phone IS NOT NULL AS INTEGER)
          + 10 * CAST(email IS NOT NULL AS INTEGER)
          + 5 * CAST(emergency_contact_name IS NOT NULL AS INTEGER)
          + 5 * CAST(primary_care_provider IS NOT NULL AS INTEGER)) / CAST(100.0 AS DOUBLE) AS data_quality_score
  FROM patient_plan pl
),
silver_patients AS (
  SELECT patient_id, mrn, first_name, last_name, age_years, sex, region, bmi, smoker, children, charges,
         insurance_plan, coverage_start_date, zip_code, phone, email, ssn_hash, primary_care_provider,
         emergency_contact_name, emergency_contact_phone, patient_risk_category, data_quality_score,
         coalesce(r.effective_date, p.as_of) AS effective_date, p.as_of AS processed_at
  FROM patient_risk r, params p
  WHERE coalesce(patient_id IS NOT NULL AND first_name IS NOT NULL AND last_name IS NOT NULL, false)
    AND coalesce(age_years BETWEEN 0 AND 150, false)
    AND coalesce(sex IN ('M', 'F', 'U'), false)
    AND coalesce(age_years <> 89, false)
    AND coalesce(data_quality_score >= 0.6, false)
    AND coalesce(ssn_hash IS NOT NULL OR patient_id IS NOT NULL, false)
),
