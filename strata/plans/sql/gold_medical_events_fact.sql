-- Clinical event fact with year and month.
WITH
-- include: _gold.sql
result AS (SELECT * FROM gold_events)
SELECT * FROM result
