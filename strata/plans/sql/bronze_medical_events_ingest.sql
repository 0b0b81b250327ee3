-- Bronze clinical events with standard types, provider kinds, urgency, measurements and safety flags.
WITH
-- include: _bronze_events.sql
result AS (
  SELECT event_id, patient_id, event_date, event_type, medical_provider, event_details, clinical_results,
         source_system, _ingested_at, _file_name, _pipeline_version, _pipeline_env, _data_quality_flags,
         event_type_standardized, is_valid_clinical_event, provider_type, event_urgency, source_system_valid,
         clinical_completeness_score, has_vital_signs, has_lab_values, blood_pressure_systolic,
         blood_pressure_diastolic, bp_within_normal_range, days_since_event, clinical_safety_flags
  FROM bronze_events
)
SELECT * FROM result
