-- Rejected landing clinical events with their ordered reason codes.
WITH
-- include: _params.sql
typed AS (
  SELECT e.*, CASE WHEN regexp_matches(event_date, '^[0-9]{4}-[0-9]{2}-[0-9]{2}$')
                   THEN CAST(try_strptime(event_date, '%Y-%m-%d') AS DATE) END AS __day
  FROM medical_event_feed e
),
reasons AS (
  SELECT t.*,
         concat_ws('', CASE WHEN NOT coalesce(length(event_id) >= 5, false) THEN 'INVALID_EVENT_ID;' END,
                       CASE WHEN NOT coalesce(length(patient_id) >= 5, false) THEN 'INVALID_PATIENT_ID;' END,
                       CASE WHEN event_date IS NULL THEN 'MISSING_EVENT_DATE;' END,
                       CASE WHEN NOT coalesce(length(event_type) > 0, false) THEN 'MISSING_EVENT_TYPE;' END,
                       CASE WHEN NOT coalesce(source_system IN ('ADT_SYSTEM', 'LAB_SYSTEM'), false)
                            THEN 'INVALID_SOURCE_SYSTEM;' END,
                       CASE WHEN coalesce(__day > p.as_of_date, false) THEN 'FUTURE_EVENT_DATE;' END,
                       CASE WHEN event_date IS NOT NULL AND __day IS NULL THEN 'INVALID_EVENT_DATE;' END)
           AS _quarantine_reason
  FROM typed t, params p
)
SELECT event_id, patient_id, event_date, event_type, medical_provider, event_details, clinical_results,
       source_system, _ingested_at, _file_name, _quarantine_reason, p.as_of AS _quarantine_timestamp,
       p.env AS _pipeline_env, 'QUARANTINED_FOR_CLINICAL_REVIEW' AS _clinical_safety_flag
FROM reasons, params p
WHERE _quarantine_reason <> ''
