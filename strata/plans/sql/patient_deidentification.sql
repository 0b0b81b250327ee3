-- De-identified demographics of every bronze patient row.
WITH
-- include: _silver_patients.sql
result AS (SELECT patient_id, effective_date, age_years, zip_code, sex, region FROM patient_deid)
SELECT * FROM result
