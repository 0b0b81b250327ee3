-- Claims beyond 1.5 interquartile ranges from the quartiles of their procedure code.
WITH
-- include: _gold.sql
q AS (
  SELECT procedure_code, quantile_cont(claim_amount, 0.25) AS q1, quantile_cont(claim_amount, 0.75) AS q3
  FROM gold_claims GROUP BY procedure_code
),
result AS (
  SELECT c.claim_id, c.procedure_code, c.claim_amount, q.q1, q.q3,
         coalesce(c.claim_amount < q.q1 - 1.5 * (q.q3 - q.q1) OR c.claim_amount > q.q3 + 1.5 * (q.q3 - q.q1), false)
           AS is_outlier
  FROM gold_claims c JOIN q ON c.procedure_code IS NOT DISTINCT FROM q.procedure_code
)
SELECT * FROM result
