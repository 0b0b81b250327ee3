-- One-row size summary of the landing data set.
WITH counts AS (
  SELECT (SELECT count(DISTINCT patient_id) FROM patient_feed) AS patients,
         (SELECT count(*) FROM patient_feed) AS patient_rows,
         (SELECT count(*) FROM claim_feed) AS claim_rows,
         (SELECT count(*) FROM medical_event_feed) AS event_rows
)
SELECT CAST(patients AS BIGINT) AS patients, CAST(patient_rows AS BIGINT) AS patient_rows,
       CAST(claim_rows AS BIGINT) AS claim_rows, CAST(event_rows AS BIGINT) AS event_rows,
       CASE WHEN patients > 0 THEN claim_rows * (1.0 / patients) END AS claims_per_patient,
       CASE WHEN patients > 0 THEN event_rows * (1.0 / patients) END AS events_per_patient
FROM counts
