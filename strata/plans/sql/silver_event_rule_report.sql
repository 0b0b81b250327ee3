-- Counts of the silver clinical event warn rules over silver events.
WITH
-- include: _silver_events.sql
judged AS (
  SELECT coalesce(event_date IS NOT NULL AND event_date <= p.as_of_date, false) AS valid_event_date,
         coalesce(event_type IN ('admission', 'discharge', 'lab_result', 'vital_signs', 'clinical_note'), false)
           AS valid_event_type,
         coalesce(medical_provider IS NOT NULL OR event_type = 'lab_result', false) AS provider_assigned
  FROM silver_events, params p
),
unpivoted AS (UNPIVOT judged ON valid_event_date, valid_event_type, provider_assigned INTO NAME rule VALUE ok)
SELECT rule, 'warn' AS action, CAST(count_if(ok) AS BIGINT) AS passed, CAST(count_if(NOT ok) AS BIGINT) AS failed
FROM unpivoted GROUP BY rule
