-- One row per current patient with encounter, stay, claim and blood pressure summaries.
WITH
-- include: _gold.sql
ev AS (SELECT patient_id, max(event_date) AS last_encounter_date,
              count_if(coalesce(event_type = 'admission', false)) AS admissions
       FROM gold_events GROUP BY patient_id),
enc AS (
  SELECT patient_id, event_type, event_date, lead(event_type) OVER w AS next_type, lead(event_date) OVER w AS next_date
  FROM gold_events WHERE event_type IN ('admission', 'discharge') AND event_date IS NOT NULL
  WINDOW w AS (PARTITION BY patient_id ORDER BY event_date, event_id)
),
st AS (SELECT patient_id, avg(date_diff('day', event_date, next_date)) AS mean_stay_days FROM enc
       WHERE event_type = 'admission' AND next_type = 'discharge' GROUP BY patient_id),
cl AS (SELECT patient_id, count(*) AS claim_count, sum(claim_amount) AS claim_total FROM gold_claims GROUP BY patient_id),
bp AS (
  SELECT patient_id, arg_max(struct_pack(s := systolic, d := diastolic), struct_pack(a := event_date, b := event_id)) AS v
  FROM (SELECT patient_id, event_id, event_date,
               TRY_CAST(nullif(regexp_extract(clinical_results, 'BP:\s*(\d{2,3})/(\d{2,3})', 1), '') AS INTEGER) AS systolic,
               TRY_CAST(nullif(regexp_extract(clinical_results, 'BP:\s*(\d{2,3})/(\d{2,3})', 2), '') AS INTEGER) AS diastolic
        FROM gold_events WHERE event_date IS NOT NULL) r
  WHERE systolic IS NOT NULL AND diastolic IS NOT NULL GROUP BY patient_id
)
SELECT g.patient_id, g.region, g.insurance_plan, g.patient_risk_category, ev.last_encounter_date,
       CAST(ev.admissions AS BIGINT) AS admissions, st.mean_stay_days,
       CAST(coalesce(cl.claim_count, 0) AS BIGINT) AS claim_count, coalesce(cl.claim_total, 0.0) AS claim_total,
       bp.v.s AS latest_systolic, bp.v.d AS latest_diastolic
FROM gold_patients g LEFT JOIN ev USING (patient_id) LEFT JOIN st USING (patient_id)
LEFT JOIN cl USING (patient_id) LEFT JOIN bp USING (patient_id)
WHERE g.is_current
