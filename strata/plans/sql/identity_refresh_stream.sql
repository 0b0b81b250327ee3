-- The maintained resolved-identity table after all records have streamed in (equals the batch resolution).
WITH
-- include: _identity.sql
result AS (SELECT * FROM identity_resolved)
SELECT * FROM result
