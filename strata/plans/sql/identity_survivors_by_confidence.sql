-- Most confident record per entity and record type, recency breaking ties.
WITH
-- include: _identity.sql
result AS (
  SELECT entity_id, identity_resolution_type, identity_resolution_id, calc, effective_from
  FROM (SELECT *, row_number() OVER (PARTITION BY entity_id, identity_resolution_type
                                     ORDER BY calc DESC NULLS LAST, effective_from DESC NULLS LAST,
                                              identity_resolution_id ASC NULLS LAST) AS rn
        FROM identity_scored) WHERE rn = 1
)
SELECT * FROM result
