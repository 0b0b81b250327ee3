-- Blood pressure readings per patient with change from the previous one and a three-reading mean.
WITH
-- include: _gold.sql
readings AS (
  SELECT patient_id, event_id, event_date,
         TRY_CAST(nullif(regexp_extract(clinical_results, 'BP:\s*(\d{2,3})/(\d{2,3})', 1), '') AS INTEGER) AS systolic,
         TRY_CAST(nullif(regexp_extract(clinical_results, 'BP:\s*(\d{2,3})/(\d{2,3})', 2), '') AS INTEGER) AS diastolic
  FROM gold_events WHERE event_date IS NOT NULL
),
result AS (
  SELECT patient_id, event_id, event_date, systolic, diastolic,
         systolic - lag(systolic) OVER w AS systolic_change, diastolic - lag(diastolic) OVER w AS diastolic_change,
         avg(systolic) OVER (w ROWS BETWEEN 2 PRECEDING AND CURRENT ROW) AS systolic_avg3,
         avg(diastolic) OVER (w ROWS BETWEEN 2 PRECEDING AND CURRENT ROW) AS diastolic_avg3
  FROM readings WHERE systolic IS NOT NULL AND diastolic IS NOT NULL
  WINDOW w AS (PARTITION BY patient_id ORDER BY event_date, event_id)
)
SELECT * FROM result
