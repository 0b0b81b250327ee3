-- Vital and lab content, blood pressure, range check, event age and safety flags of every landing event.
WITH
-- include: _bronze_events.sql
result AS (
  SELECT event_id, patient_id, has_vital_signs, has_lab_values, blood_pressure_systolic, blood_pressure_diastolic,
         bp_within_normal_range, days_since_event, clinical_safety_flags
  FROM event_prepared
)
SELECT * FROM result
