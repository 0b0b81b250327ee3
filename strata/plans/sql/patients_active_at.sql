-- The version of each patient valid at the run instant.
WITH
-- include: _gold.sql
result AS (
  SELECT g.* FROM gold_patients g, params p
  WHERE g.effective_from <= p.as_of AND (g.effective_to IS NULL OR g.effective_to > p.as_of)
)
SELECT * FROM result
