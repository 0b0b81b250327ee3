-- First value with a unit of each test in a lab result, with the patient's previous value of that test.
WITH
-- include: _gold.sql
tests AS (
  SELECT * FROM (VALUES ('glucose', 'mg/dl'), ('cholesterol', 'mg/dl'), ('hemoglobin', 'g/dl')) t(test, unit)
),
measured AS (
  SELECT event_id, patient_id, event_date, test,
         TRY_CAST(regexp_extract(lower(clinical_results), test || '[^0-9,;]*([0-9]+(?:\.[0-9]+)?) *' || unit, 1) AS DOUBLE) AS value
  FROM gold_events, tests WHERE event_type = 'lab_result' AND clinical_results IS NOT NULL
),
result AS (
  SELECT event_id, patient_id, event_date, test, value, lag(value) OVER w AS previous_value, value - lag(value) OVER w AS value_change
  FROM measured WHERE value IS NOT NULL
  WINDOW w AS (PARTITION BY patient_id, test ORDER BY event_date NULLS LAST, event_id)
)
SELECT * FROM result
