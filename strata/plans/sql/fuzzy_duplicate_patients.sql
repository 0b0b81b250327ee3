-- Different patients with the same birth date whose full names are within two edits (brute force).
WITH ranked AS (
  SELECT *, row_number() OVER (PARTITION BY patient_id ORDER BY _ingested_at DESC, effective_date DESC NULLS LAST,
              _file_name DESC, mrn NULLS LAST, first_name NULLS LAST, last_name NULLS LAST, date_of_birth NULLS LAST,
              gender NULLS LAST, address_line1 NULLS LAST, city NULLS LAST, state NULLS LAST, zip_code NULLS LAST,
              phone NULLS LAST, email NULLS LAST, ssn NULLS LAST, insurance_id NULLS LAST,
              primary_care_provider NULLS LAST, emergency_contact_name NULLS LAST,
              emergency_contact_phone NULLS LAST, source_system NULLS LAST, effective_date NULLS LAST,
              created_at NULLS LAST) AS rn
  FROM patient_feed WHERE patient_id IS NOT NULL
),
named AS (
  SELECT patient_id, CAST(try_strptime(date_of_birth, '%Y-%m-%d') AS DATE) AS dob,
         lower(trim(first_name || ' ' || last_name)) AS full_name
  FROM ranked
  WHERE rn = 1 AND first_name IS NOT NULL AND last_name IS NOT NULL
    AND regexp_matches(date_of_birth, '^[0-9]{4}-[0-9]{2}-[0-9]{2}$')
    AND try_strptime(date_of_birth, '%Y-%m-%d') IS NOT NULL
)
SELECT a.patient_id AS patient_a, b.patient_id AS patient_b, a.dob AS date_of_birth,
       CAST(levenshtein(a.full_name, b.full_name) AS INTEGER) AS name_distance
FROM named a JOIN named b ON a.dob = b.dob AND a.patient_id < b.patient_id
WHERE levenshtein(a.full_name, b.full_name) <= 2
