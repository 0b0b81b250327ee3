-- include: _params.sql
event_typed AS (
  SELECT e.*,
         CASE WHEN regexp_matches(event_date, '^[0-9]{4}-[0-9]{2}-[0-9]{2}$')
              THEN CAST(try_strptime(event_date, '%Y-%m-%d') AS DATE) END AS __day,
         CASE WHEN upper(event_type) IN ('ADMIT', 'ADMISSION', 'ADMITTED') THEN 'admission'
              WHEN upper(event_type) IN ('DISCHARGE', 'DISCHARGED', 'RELEASED') THEN 'discharge'
              WHEN upper(event_type) IN ('LAB', 'LAB_RESULT', 'LABORATORY') THEN 'lab_result'
              WHEN upper(event_type) IN ('VITALS', 'VITAL_SIGNS', 'VITAL') THEN 'vital_signs'
              WHEN upper(event_type) IN ('NOTE', 'CLINICAL_NOTE', 'NOTES') THEN 'clinical_note'
              ELSE event_type END AS event_type_standardized,
         TRY_CAST(nullif(regexp_extract(clinical_results, 'BP:\s*(\d{2,3})/(\d{2,3})', 1), '') AS INTEGER) AS blood_pressure_systolic,
         TRY_CAST(nullif(regexp_extract(clinical_results, 'BP:\s*(\d{2,3})/(\d{2,3})', 2), '') AS INTEGER) AS blood_pressure_diastolic
  FROM medical_event_feed e
),
event_measured AS (
  SELECT t.*,
         coalesce(contains(upper(clinical_results), 'BP:') OR contains(upper(clinical_results), 'BLOOD PRESSURE')
                  OR contains(upper(clinical_results), 'HR:') OR contains(upper(clinical_results), 'HEART RATE'), false)
           AS has_vital_signs,
         coalesce(contains(upper(clinical_results), 'GLUCOSE') OR contains(upper(clinical_results), 'CHOLESTEROL')
                  OR contains(upper(clinical_results), 'HEMOGLOBIN') OR contains(upper(clinical_results), 'MG/DL'), false)
           AS has_lab_values,
         CASE WHEN blood_pressure_systolic IS NOT NULL AND blood_pressure_diastolic IS NOT NULL
              THEN blood_pressure_systolic BETWEEN 90 AND 180 AND blood_pressure_diastolic BETWEEN 60 AND 120 END
           AS bp_within_normal_range,
         CAST(date_diff('day', __day, p.as_of_date) AS INTEGER) AS days_since_event
  FROM event_typed t, params p
),
event_prepared AS (
  SELECT m.*,
         concat_ws('', CASE WHEN coalesce(blood_pressure_systolic > 200 OR blood_pressure_diastolic > 120, false)
                            THEN 'HYPERTENSIVE_CRISIS;' END,
                       CASE WHEN coalesce(blood_pressure_systolic < 70 OR blood_pressure_diastolic < 40, false)
                            THEN 'HYPOTENSIVE_EMERGENCY;' END,
                       CASE WHEN coalesce(days_since_event > 90, false) THEN 'STALE_CLINICAL_DATA;' END)
           AS clinical_safety_flags,
         'v1.0' AS _pipeline_version, p.env AS _pipeline_env,
         concat_ws('', CASE WHEN NOT coalesce(length(event_id) >= 5, false) THEN 'INVALID_EVENT_ID;' END,
                       CASE WHEN NOT coalesce(length(patient_id) >= 5, false) THEN 'INVALID_PATIENT_ID;' END,
                       CASE WHEN event_date IS NULL THEN 'MISSING_EVENT_DATE;' END,
                       CASE WHEN NOT coalesce(length(event_type) > 0, false) THEN 'MISSING_EVENT_TYPE;' END)
           AS _data_quality_flags,
         coalesce(event_type_standardized IN ('admission', 'discharge', 'lab_result', 'vital_signs', 'clinical_note'), false)
           AS is_valid_clinical_event,
         CASE WHEN upper(medical_provider) LIKE '%DR_%' THEN 'physician'
              WHEN upper(medical_provider) LIKE '%NP_%' THEN 'nurse_practitioner'
              WHEN upper(medical_provider) LIKE '%PA_%' THEN 'physician_assistant'
              WHEN upper(medical_provider) LIKE '%RN_%' THEN 'registered_nurse' ELSE 'unknown' END AS provider_type,
         CASE WHEN event_type_standardized IN ('admission', 'discharge') THEN 'high'
              WHEN event_type_standardized = 'vital_signs' THEN 'medium'
              WHEN event_type_standardized IN ('lab_result', 'clinical_note') THEN 'low' ELSE 'unknown' END AS event_urgency,
         coalesce(source_system IN ('ADT_SYSTEM', 'LAB_SYSTEM'), false) AS source_system_valid,
         (150 * CAST(event_id IS NOT NULL AS INTEGER) + 150 * CAST(patient_id IS NOT NULL AS INTEGER)
          + 150 * CAST(event_date IS NOT NULL AS INTEGER) + 150 * CAST(event_type IS NOT NULL AS INTEGER)
          + 150 * CAST(medical_provider IS NOT NULL AS INTEGER) + 125 * CAST(event_details IS NOT NULL AS INTEGER)
          + 125 * CAST(clinical_results IS NOT NULL AS INTEGER)) / CAST(1000.0 AS DOUBLE) AS clinical_completeness_score
  FROM event_measured m, params p
),
bronze_events AS (
  SELECT e.* FROM event_prepared e, params p
  WHERE coalesce(length(event_id) >= 5, false) AND coalesce(length(patient_id) >= 5, false)
    AND event_date IS NOT NULL AND coalesce(length(event_type) > 0, false)
    AND coalesce(source_system IN ('ADT_SYSTEM', 'LAB_SYSTEM'), false)
    AND coalesce(__day <= p.as_of_date, false)
),
