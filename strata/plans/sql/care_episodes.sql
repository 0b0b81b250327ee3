-- Events no more than 30 days apart, and the patient's claims between the first and last of them.
WITH
-- include: _gold.sql
dated AS (
  SELECT patient_id, event_date, event_type,
         lag(event_date) OVER (PARTITION BY patient_id ORDER BY event_date, event_id) AS previous
  FROM gold_events WHERE event_date IS NOT NULL
),
starts AS (
  SELECT patient_id, event_date AS episode_start,
         lead(event_date) OVER (PARTITION BY patient_id ORDER BY event_date) AS next_start
  FROM dated WHERE previous IS NULL OR date_diff('day', previous, event_date) > 30
),
found AS (
  SELECT s.patient_id, s.episode_start, max(d.event_date) AS episode_end, count(*) AS event_count,
         count(*) FILTER (WHERE d.event_type = 'admission') AS admissions
  FROM starts s JOIN dated d ON d.patient_id = s.patient_id AND d.event_date >= s.episode_start
    AND (s.next_start IS NULL OR d.event_date < s.next_start)
  GROUP BY s.patient_id, s.episode_start
),
result AS (
  SELECT f.patient_id, f.episode_start, f.episode_end, f.event_count, f.admissions,
         count(c.claim_id) AS claim_count, coalesce(sum(c.claim_amount), CAST(0 AS DOUBLE)) AS claim_total
  FROM found f LEFT JOIN gold_claims c ON c.patient_id = f.patient_id AND c.claim_date BETWEEN f.episode_start AND f.episode_end
  GROUP BY ALL
)
SELECT * FROM result
