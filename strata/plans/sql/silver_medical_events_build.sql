-- Latest delivery per clinical event for known patients.
WITH
-- include: _silver_events.sql
result AS (SELECT * FROM silver_events)
SELECT * FROM result
