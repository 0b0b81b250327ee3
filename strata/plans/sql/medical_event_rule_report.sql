-- Pass and fail counts of every bronze clinical event rule over the landing rows.
WITH
-- include: _params.sql
judged AS (
  SELECT coalesce(length(event_id) >= 5, false) AS valid_event_id,
         coalesce(length(patient_id) >= 5, false) AS valid_patient_reference,
         event_date IS NOT NULL AS valid_event_date,
         coalesce(length(event_type) > 0, false) AS valid_event_type,
         coalesce(source_system IN ('ADT_SYSTEM', 'LAB_SYSTEM'), false) AS valid_source_system,
         coalesce(regexp_matches(event_date, '^[0-9]{4}-[0-9]{2}-[0-9]{2}$')
                  AND CAST(try_strptime(event_date, '%Y-%m-%d') AS DATE) <= p.as_of_date, false) AS no_future_events,
         coalesce(event_date >= '2020-01-01', false) AS reasonable_event_dates,
         event_type IS NOT NULL AS valid_event_types,
         coalesce(length(medical_provider) > 0, false) AS has_medical_provider,
         (event_details IS NOT NULL OR clinical_results IS NOT NULL) AS clinical_data_present
  FROM medical_event_feed, params p
),
unpivoted AS (
  UNPIVOT judged ON valid_event_id, valid_patient_reference, valid_event_date, valid_event_type,
                    valid_source_system, no_future_events, reasonable_event_dates, valid_event_types,
                    has_medical_provider, clinical_data_present
  INTO NAME rule VALUE ok
)
SELECT rule,
       CASE WHEN rule IN ('reasonable_event_dates', 'valid_event_types', 'has_medical_provider', 'clinical_data_present')
            THEN 'warn' ELSE 'drop' END AS action,
       CAST(count_if(ok) AS BIGINT) AS passed, CAST(count_if(NOT ok) AS BIGINT) AS failed
FROM unpivoted GROUP BY rule
