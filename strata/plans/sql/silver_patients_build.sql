-- Silver patients: de-identified demographics, placeholder profile, plan, risk and quality; failing rows dropped.
WITH
-- include: _silver_patients.sql
result AS (SELECT * FROM silver_patients)
SELECT * FROM result
