-- Pass and fail counts of every bronze patient rule over the prepared landing rows.
WITH
-- include: _bronze_patients.sql
judged AS (
  SELECT
    coalesce(patient_id IS NOT NULL AND length(patient_id) >= 5, false) AS valid_patient_id,
    coalesce(first_name IS NOT NULL AND last_name IS NOT NULL
             AND NOT contains(upper(first_name), 'TEST') AND NOT contains(upper(last_name), 'TEST'), false) AS no_test_patients,
    ssn_hash IS NOT NULL AS hipaa_compliant_ssn_hashed,
    coalesce(source_system = 'EHR_SYSTEM', false) AS valid_source_system,
    effective_date IS NOT NULL AS valid_effective_date,
    coalesce(effective_date >= CAST(p.as_of_date - INTERVAL 365 DAY AS TIMESTAMPTZ), false) AS data_freshness,
    (first_name IS NOT NULL AND last_name IS NOT NULL) AS valid_demographics,
    coalesce(date_of_birth IS NULL OR (
      regexp_matches(date_of_birth, '^[0-9]{4}-[0-9]{2}-[0-9]{2}$')
      AND CAST(try_strptime(date_of_birth, '%Y-%m-%d') AS DATE) BETWEEN DATE '1900-01-01' AND p.as_of_date), false)
      AS reasonable_birth_dates
  FROM patient_prepared, params p
),
counted AS (
  SELECT count(*) AS n,
         count_if(valid_patient_id) AS valid_patient_id, count_if(no_test_patients) AS no_test_patients,
         count_if(hipaa_compliant_ssn_hashed) AS hipaa_compliant_ssn_hashed,
         count_if(valid_source_system) AS valid_source_system, count_if(valid_effective_date) AS valid_effective_date,
         count_if(data_freshness) AS data_freshness, count_if(valid_demographics) AS valid_demographics,
         count_if(reasonable_birth_dates) AS reasonable_birth_dates
  FROM judged
)
SELECT rule, action, CAST(passed AS BIGINT) AS passed, CAST(n - passed AS BIGINT) AS failed
FROM counted, (VALUES ('valid_patient_id', 'drop'), ('no_test_patients', 'drop'), ('hipaa_compliant_ssn_hashed', 'drop'),
                      ('valid_source_system', 'drop'), ('valid_effective_date', 'drop'), ('data_freshness', 'warn'),
                      ('valid_demographics', 'warn'), ('reasonable_birth_dates', 'warn')) AS r(rule, action),
     LATERAL (SELECT CASE rule WHEN 'valid_patient_id' THEN valid_patient_id WHEN 'no_test_patients' THEN no_test_patients
                               WHEN 'hipaa_compliant_ssn_hashed' THEN hipaa_compliant_ssn_hashed
                               WHEN 'valid_source_system' THEN valid_source_system
                               WHEN 'valid_effective_date' THEN valid_effective_date WHEN 'data_freshness' THEN data_freshness
                               WHEN 'valid_demographics' THEN valid_demographics
                               ELSE reasonable_birth_dates END AS passed) x
