-- include: _silver_patients.sql
-- include: _bronze_events.sql
event_shaped AS (
  SELECT event_id, patient_id, __day AS event_date, event_type_standardized AS event_type,
         regexp_replace(medical_provider, '^\s+|\s+$', '', 'g') AS medical_provider,
         CASE WHEN event_type_standardized IN ('admission', 'discharge') THEN 'encounter'
              WHEN event_type_standardized IN ('lab_result', 'vital_signs') THEN 'measurement'
              WHEN event_type_standardized = 'clinical_note' THEN 'documentation' ELSE 'other' END AS event_category,
         event_details, clinical_results, p.as_of AS processed_at, _ingested_at, _file_name
  FROM bronze_events, params p
),
silver_events AS (
  SELECT event_id, patient_id, event_date, event_type, medical_provider, event_category, event_details,
         clinical_results, processed_at
  FROM (
    SELECT *, row_number() OVER (PARTITION BY event_id ORDER BY _ingested_at DESC, _file_name DESC NULLS LAST,
                                 event_id, patient_id NULLS LAST, event_date NULLS LAST, event_type NULLS LAST,
                                 medical_provider NULLS LAST, event_category NULLS LAST, event_details NULLS LAST,
                                 clinical_results NULLS LAST) AS __rn
    FROM event_shaped) x
  WHERE __rn = 1 AND patient_id IN (SELECT patient_id FROM silver_patients)
),
