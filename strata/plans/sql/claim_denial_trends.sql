-- Monthly denial rates per provider and diagnosis family with the change from the previous month.
WITH
-- include: _gold.sql
monthly AS (
  SELECT provider_id, substring(diagnosis_code, 1, 1) AS diagnosis_family, claim_month,
         CAST(count(*) AS BIGINT) AS claims, CAST(count_if(claim_status = 'denied') AS BIGINT) AS denied
  FROM gold_claims WHERE claim_month IS NOT NULL GROUP BY ALL
)
SELECT provider_id, diagnosis_family, claim_month, claims, denied, 100.0 * denied / claims AS denial_rate,
       100.0 * denied / claims - lag(100.0 * denied / claims) OVER (PARTITION BY provider_id, diagnosis_family
                                                                     ORDER BY claim_month) AS denial_rate_change
FROM monthly
