-- Bronze-valid clinical events whose blood pressure signals a crisis or an emergency.
WITH
-- include: _bronze_events.sql
result AS (
  SELECT event_id, patient_id, event_date, medical_provider, blood_pressure_systolic, blood_pressure_diastolic,
         clinical_safety_flags, _ingested_at
  FROM bronze_events
  WHERE contains(clinical_safety_flags, 'HYPERTENSIVE_CRISIS') OR contains(clinical_safety_flags, 'HYPOTENSIVE_EMERGENCY')
)
SELECT * FROM result
