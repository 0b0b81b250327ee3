-- One surviving identity per entity and record type, scored and MRN-canonical.
WITH
-- include: _identity.sql
result AS (SELECT * FROM identity_resolved)
SELECT * FROM result
