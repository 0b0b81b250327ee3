-- Type-2 patient dimension.
WITH
-- include: _gold.sql
result AS (SELECT * FROM gold_patients)
SELECT * FROM result
