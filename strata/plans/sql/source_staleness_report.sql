-- Time since the last delivery of each source system against its freshness target.
WITH d AS (
  SELECT 'patients' AS feed, source_system, _ingested_at FROM patient_feed
  UNION ALL SELECT 'claims', source_system, _ingested_at FROM claim_feed
  UNION ALL SELECT 'medical_events', source_system, _ingested_at FROM medical_event_feed
),
g AS (
  SELECT feed, source_system, count(*) AS rows, max(_ingested_at) AS last_ingested_at
  FROM d WHERE source_system IS NOT NULL GROUP BY feed, source_system
)
SELECT feed, source_system, CAST(rows AS BIGINT) AS rows, last_ingested_at,
       CAST(floor((epoch_us(TIMESTAMPTZ '2024-04-15 00:00:00+00') - epoch_us(last_ingested_at)) / 1000000.0) AS BIGINT)
         AS staleness_seconds,
       CAST(CASE source_system WHEN 'EHR_SYSTEM' THEN 30 WHEN 'ADT_SYSTEM' THEN 15 WHEN 'LAB_SYSTEM' THEN 3600 END AS BIGINT)
         AS target_seconds,
       CAST(floor((epoch_us(TIMESTAMPTZ '2024-04-15 00:00:00+00') - epoch_us(last_ingested_at)) / 1000000.0) AS BIGINT)
         > CASE source_system WHEN 'EHR_SYSTEM' THEN 30 WHEN 'ADT_SYSTEM' THEN 15 WHEN 'LAB_SYSTEM' THEN 3600 END AS stale
FROM g
