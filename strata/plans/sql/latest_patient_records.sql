-- The latest delivered record of each patient id, with the number of deliveries.
WITH keyed AS (SELECT * FROM patient_feed WHERE patient_id IS NOT NULL),
ranked AS (
  SELECT *, row_number() OVER (PARTITION BY patient_id ORDER BY _ingested_at DESC, effective_date DESC NULLS LAST,
              _file_name DESC, patient_id, mrn NULLS LAST, first_name NULLS LAST, last_name NULLS LAST,
              date_of_birth NULLS LAST, gender NULLS LAST, address_line1 NULLS LAST, city NULLS LAST, state NULLS LAST,
              zip_code NULLS LAST, phone NULLS LAST, email NULLS LAST, ssn NULLS LAST, insurance_id NULLS LAST,
              primary_care_provider NULLS LAST, emergency_contact_name NULLS LAST, emergency_contact_phone NULLS LAST,
              source_system NULLS LAST, effective_date NULLS LAST, created_at NULLS LAST) AS rn,
         count(*) OVER (PARTITION BY patient_id) AS versions
  FROM keyed
)
SELECT patient_id, mrn, first_name, last_name, date_of_birth, gender, address_line1, city, state, zip_code, phone,
       email, ssn, insurance_id, primary_care_provider, emergency_contact_name, emergency_contact_phone,
       source_system, effective_date, created_at, _ingested_at, _file_name, CAST(versions AS BIGINT) AS versions
FROM ranked WHERE rn = 1
