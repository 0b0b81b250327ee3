-- The best valid record at each instant where any record starts or ends, joined into longest spans.
WITH
-- include: _identity.sql
valid AS (
  SELECT entity_id, identity_resolution_type, identity_resolution_id, calc, effective_from, effective_to
  FROM identity_scored WHERE effective_to IS NULL OR effective_to > effective_from
),
instants AS (
  SELECT entity_id, identity_resolution_type, effective_from AS t FROM valid
  UNION
  SELECT entity_id, identity_resolution_type, effective_to FROM valid WHERE effective_to IS NOT NULL
),
best AS (
  SELECT i.entity_id, i.identity_resolution_type, i.t, v.identity_resolution_id, v.calc,
         row_number() OVER (PARTITION BY i.entity_id, i.identity_resolution_type, i.t
                            ORDER BY v.calc DESC NULLS LAST, v.effective_from DESC NULLS LAST, v.identity_resolution_id) AS place
  FROM instants i
  LEFT JOIN valid v ON v.entity_id = i.entity_id AND v.identity_resolution_type IS NOT DISTINCT FROM i.identity_resolution_type
    AND v.effective_from <= i.t AND (v.effective_to IS NULL OR v.effective_to > i.t)
),
told AS (
  SELECT *, lag(identity_resolution_id) OVER w AS last_id, lag(calc) OVER w AS last_calc
  FROM best WHERE place = 1
  WINDOW w AS (PARTITION BY entity_id, identity_resolution_type ORDER BY t)
),
changes AS (
  SELECT *, lead(t) OVER (PARTITION BY entity_id, identity_resolution_type ORDER BY t) AS next_t
  FROM told WHERE identity_resolution_id IS DISTINCT FROM last_id OR calc IS DISTINCT FROM last_calc
),
result AS (
  SELECT entity_id, identity_resolution_type, t AS valid_from, next_t AS valid_to, identity_resolution_id, calc
  FROM changes WHERE identity_resolution_id IS NOT NULL
)
SELECT * FROM result
