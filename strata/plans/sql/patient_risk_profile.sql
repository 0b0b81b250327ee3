-- Placeholder health profile, premium, plan and risk tier of every de-identified bronze row.
WITH
-- include: _silver_patients.sql
result AS (SELECT patient_id, effective_date, bmi, smoker, children, charges, insurance_plan, coverage_start_date,
                  patient_risk_category FROM patient_risk)
SELECT * FROM result
