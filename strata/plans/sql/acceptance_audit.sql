-- Go-live acceptance checks over bronze, silver and resolved identity tables.
WITH
-- include: _silver_claims.sql
-- include: _silver_events.sql
-- include: _identity.sql
checks AS (
  SELECT 'patient_volume' AS "check", CAST((SELECT count(DISTINCT patient_id) FROM silver_patients) AS DOUBLE) AS observed
  UNION ALL SELECT 'ssn_hashed', CAST((SELECT count_if(ssn_hash IS NULL) FROM bronze_patients) AS DOUBLE)
  UNION ALL SELECT 'age_capped', CAST((SELECT max(age_years) FROM silver_patients) AS DOUBLE)
  UNION ALL SELECT 'no_orphan_claims', CAST((SELECT count(*) FROM silver_claims
                                             WHERE patient_id NOT IN (SELECT patient_id FROM silver_patients)) AS DOUBLE)
  UNION ALL SELECT 'no_orphan_events', CAST((SELECT count(*) FROM silver_events
                                             WHERE patient_id NOT IN (SELECT patient_id FROM silver_patients)) AS DOUBLE)
  UNION ALL SELECT 'mean_quality', (SELECT avg(data_quality_score) FROM silver_patients)
  UNION ALL SELECT 'identity_confidence', (SELECT avg(confidence_score) FROM identity_resolved WHERE confidence_score >= 0.85)
  UNION ALL SELECT 'identity_fresh', CAST((SELECT count_if(effective_from < p.as_of - INTERVAL 4 HOUR)
                                           FROM identity_resolved, params p) AS DOUBLE)
)
SELECT "check", observed,
       CASE "check" WHEN 'patient_volume' THEN observed > 1000 WHEN 'ssn_hashed' THEN observed = 0
                    WHEN 'age_capped' THEN coalesce(observed <= 90, true) WHEN 'mean_quality' THEN coalesce(observed >= 0.95, false)
                    WHEN 'identity_confidence' THEN coalesce(observed >= 0.90, false) ELSE observed = 0 END AS passed
FROM checks
