-- Clinical event deliveries no older than 30 days before the run instant.
SELECT * FROM medical_event_feed
WHERE _ingested_at >= TIMESTAMPTZ '2024-04-15 00:00:00+00' - INTERVAL 30 DAY
