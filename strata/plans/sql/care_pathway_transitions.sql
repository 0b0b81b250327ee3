-- Counts, patients and mean gap of each consecutive pair of event types per patient.
WITH
-- include: _gold.sql
pairs AS (
  SELECT patient_id, event_type AS from_type,
         lead(event_type) OVER w AS to_type, lead(event_date) OVER w AS next_date, event_date,
         lead(event_id) OVER w AS next_id
  FROM gold_events WHERE event_date IS NOT NULL
  WINDOW w AS (PARTITION BY patient_id ORDER BY event_date, event_id)
),
result AS (
  SELECT from_type, to_type, CAST(count(*) AS BIGINT) AS transitions,
         CAST(count(DISTINCT patient_id) AS BIGINT) AS patients, avg(date_diff('day', event_date, next_date)) AS mean_gap_days
  FROM pairs WHERE next_id IS NOT NULL GROUP BY from_type, to_type
)
SELECT * FROM result
