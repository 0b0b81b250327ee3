-- Each admission with the discharge directly after it, and the stay in days.
WITH
-- include: _gold.sql
enc AS (
  SELECT patient_id, event_id, event_date, event_type,
         lead(event_type) OVER w AS next_type, lead(event_id) OVER w AS next_id, lead(event_date) OVER w AS next_date
  FROM gold_events
  WHERE event_type IN ('admission', 'discharge') AND event_date IS NOT NULL
  WINDOW w AS (PARTITION BY patient_id ORDER BY event_date, event_id)
),
result AS (
  SELECT patient_id, event_id AS admission_event_id, event_date AS admission_date,
         CASE WHEN next_type = 'discharge' THEN next_id END AS discharge_event_id,
         CASE WHEN next_type = 'discharge' THEN next_date END AS discharge_date,
         CAST(CASE WHEN next_type = 'discharge' THEN date_diff('day', event_date, next_date) END AS INTEGER) AS stay_days
  FROM enc WHERE event_type = 'admission'
)
SELECT * FROM result
