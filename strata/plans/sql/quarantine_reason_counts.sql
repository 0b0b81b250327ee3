-- Quarantined landing rows per reason code and entity, with their share of the entity's landing rows.
WITH
-- include: _params.sql
pq AS (
  SELECT concat_ws('',
           CASE WHEN NOT coalesce(length(patient_id) >= 5, false) THEN 'INVALID_PATIENT_ID;' END,
           CASE WHEN coalesce(contains(upper(first_name), 'TEST'), false) OR coalesce(contains(upper(last_name), 'TEST'), false)
                THEN 'TEST_PATIENT;' END,
           CASE WHEN NOT coalesce(source_system = 'EHR_SYSTEM', false) THEN 'INVALID_SOURCE_SYSTEM;' END,
           CASE WHEN effective_date IS NULL THEN 'MISSING_EFFECTIVE_DATE;' END,
           CASE WHEN NOT coalesce(length(ssn) > 0, false) THEN 'MISSING_SSN;' END,
           CASE WHEN first_name IS NULL OR last_name IS NULL THEN 'MISSING_NAME;' END) AS r
  FROM patient_feed
),
cq AS (
  SELECT concat_ws('', CASE WHEN NOT coalesce(length(claim_id) >= 5, false) THEN 'INVALID_CLAIM_ID;' END,
                       CASE WHEN NOT coalesce(length(patient_id) >= 5, false) THEN 'INVALID_PATIENT_ID;' END,
                       CASE WHEN NOT coalesce(length(claim_amount) > 0, false) THEN 'MISSING_CLAIM_AMOUNT;' END,
                       CASE WHEN claim_date IS NULL THEN 'MISSING_CLAIM_DATE;' END,
                       CASE WHEN NOT coalesce(source_system = 'CLAIMS_SYSTEM', false) THEN 'INVALID_SOURCE_SYSTEM;' END,
                       CASE WHEN coalesce(starts_with(claim_amount, '-'), false) THEN 'NEGATIVE_CLAIM_AMOUNT;' END) AS r
  FROM claim_feed
),
eq AS (
  SELECT concat_ws('', CASE WHEN NOT coalesce(length(event_id) >= 5, false) THEN 'INVALID_EVENT_ID;' END,
                       CASE WHEN NOT coalesce(length(patient_id) >= 5, false) THEN 'INVALID_PATIENT_ID;' END,
                       CASE WHEN event_date IS NULL THEN 'MISSING_EVENT_DATE;' END,
                       CASE WHEN NOT coalesce(length(event_type) > 0, false) THEN 'MISSING_EVENT_TYPE;' END,
                       CASE WHEN NOT coalesce(source_system IN ('ADT_SYSTEM', 'LAB_SYSTEM'), false)
                            THEN 'INVALID_SOURCE_SYSTEM;' END,
                       CASE WHEN coalesce(__day > p.as_of_date, false) THEN 'FUTURE_EVENT_DATE;' END,
                       CASE WHEN event_date IS NOT NULL AND __day IS NULL THEN 'INVALID_EVENT_DATE;' END) AS r
  FROM (SELECT *, CASE WHEN regexp_matches(event_date, '^[0-9]{4}-[0-9]{2}-[0-9]{2}$')
                       THEN CAST(try_strptime(event_date, '%Y-%m-%d') AS DATE) END AS __day
        FROM medical_event_feed) e, params p
),
codes AS (
  SELECT 'patients' AS entity, unnest(string_split(r, ';')) AS reason FROM pq
  UNION ALL SELECT 'claims', unnest(string_split(r, ';')) FROM cq
  UNION ALL SELECT 'medical_events', unnest(string_split(r, ';')) FROM eq
),
totals AS (
  SELECT 'patients' AS entity, count(*) AS n FROM patient_feed
  UNION ALL SELECT 'claims', count(*) FROM claim_feed
  UNION ALL SELECT 'medical_events', count(*) FROM medical_event_feed
)
SELECT c.entity, c.reason, CAST(count(*) AS BIGINT) AS rows, 100.0 * count(*) / max(t.n) AS share
FROM codes c JOIN totals t ON c.entity = t.entity
WHERE c.reason <> ''
GROUP BY c.entity, c.reason
