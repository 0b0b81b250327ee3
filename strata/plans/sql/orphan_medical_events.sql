-- Bronze clinical events whose patient is unknown to bronze patients.
WITH
-- include: _bronze_patients.sql
-- include: _bronze_events.sql
result AS (
  SELECT event_id, patient_id, event_date, _file_name FROM bronze_events e
  WHERE NOT EXISTS (SELECT 1 FROM bronze_patients p WHERE p.patient_id = e.patient_id)
)
SELECT * FROM result
