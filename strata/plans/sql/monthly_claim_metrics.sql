-- Claims by month and category: volume, patients, amounts and denial rate.
WITH
-- include: _gold.sql
result AS (
  SELECT claim_month, claim_category, CAST(count(*) AS BIGINT) AS claims,
         CAST(count(DISTINCT patient_id) AS BIGINT) AS patients, sum(claim_amount) AS total_amount,
         avg(claim_amount) AS mean_amount, 100.0 * count_if(claim_status = 'denied') / count(*) AS denial_rate
  FROM gold_claims GROUP BY claim_month, claim_category
)
SELECT * FROM result
