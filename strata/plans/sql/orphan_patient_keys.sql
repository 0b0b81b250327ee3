-- Patient ids referenced by claims or events but never delivered as patients.
WITH known AS (SELECT DISTINCT patient_id FROM patient_feed WHERE patient_id IS NOT NULL),
refs AS (
  SELECT patient_id, 'claims' AS source FROM claim_feed WHERE patient_id IS NOT NULL
  UNION ALL
  SELECT patient_id, 'medical_events' AS source FROM medical_event_feed WHERE patient_id IS NOT NULL
)
SELECT patient_id, source, CAST(count(*) AS BIGINT) AS "references"
FROM refs WHERE patient_id NOT IN (SELECT patient_id FROM known)
GROUP BY patient_id, source
