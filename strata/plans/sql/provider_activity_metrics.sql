-- Events, patients, admissions and first and last activity per provider.
WITH
-- include: _gold.sql
result AS (
  SELECT medical_provider, CAST(count(*) AS BIGINT) AS events, CAST(count(DISTINCT patient_id) AS BIGINT) AS patients,
         CAST(count_if(coalesce(event_type = 'admission', false)) AS BIGINT) AS admissions,
         min(event_date) AS first_event_date, max(event_date) AS last_event_date
  FROM gold_events GROUP BY medical_provider
)
SELECT * FROM result
