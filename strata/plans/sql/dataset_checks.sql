-- Unique keys, non-empty and minimum-size checks of the patient dimension and resolved identities.
WITH
-- include: _gold.sql
-- include: _identity.sql
checks AS (
  SELECT 'gold_patients' AS dataset, 'unique_current_key' AS "check",
         (SELECT count(*) - count(DISTINCT patient_id) FROM gold_patients WHERE is_current) AS observed
  UNION ALL SELECT 'gold_patients', 'not_empty', (SELECT count(*) FROM gold_patients)
  UNION ALL SELECT 'resolved_identity', 'unique_key',
         (SELECT count(*) - count(DISTINCT identity_resolution_id) FROM identity_resolved)
  UNION ALL SELECT 'resolved_identity', 'min_rows', (SELECT count(*) FROM identity_resolved)
)
SELECT dataset, "check", CAST(observed AS BIGINT) AS observed,
       CASE "check" WHEN 'unique_current_key' THEN observed = 0 WHEN 'not_empty' THEN observed > 0
                    WHEN 'unique_key' THEN observed = 0 ELSE observed >= 100 END AS passed
FROM checks
