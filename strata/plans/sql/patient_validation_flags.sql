-- Silver patients with their ordered clinical review flags.
WITH
-- include: _silver_patients.sql
result AS (
  SELECT patient_id, effective_date,
         concat_ws('', CASE WHEN coalesce(age_years > 100, false) THEN 'EXTREME_AGE;' END,
                       CASE WHEN coalesce(bmi > 45, false) THEN 'EXTREME_BMI;' END,
                       CASE WHEN coalesce(data_quality_score < 0.5, false) THEN 'LOW_DATA_QUALITY;' END,
                       CASE WHEN coalesce(age_years > 70 AND emergency_contact_name IS NULL, false)
                            THEN 'ELDERLY_NO_EMERGENCY_CONTACT;' END) AS clinical_validation_flags
  FROM silver_patients
)
SELECT * FROM result
