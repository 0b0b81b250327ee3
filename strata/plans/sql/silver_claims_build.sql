-- Latest valid delivery per claim for known patients.
WITH
-- include: _silver_claims.sql
result AS (SELECT * FROM silver_claims)
SELECT * FROM result
