-- Connected clusters of the link graph, ignoring direction (brute-force closure).
WITH RECURSIVE nodes AS (
  SELECT source_identity_resolution_id AS id FROM identity_links
  UNION SELECT target_identity_resolution_id FROM identity_links WHERE target_identity_resolution_id IS NOT NULL
),
e AS (
  SELECT source_identity_resolution_id AS a, target_identity_resolution_id AS b FROM identity_links
  WHERE target_identity_resolution_id IS NOT NULL
  UNION SELECT target_identity_resolution_id, source_identity_resolution_id FROM identity_links
  WHERE target_identity_resolution_id IS NOT NULL
),
reach(a, b) AS (
  SELECT id, id FROM nodes
  UNION SELECT r.a, e.b FROM reach r JOIN e ON r.b = e.a
),
comp AS (SELECT a AS id, min(b) AS component_id FROM reach GROUP BY a)
SELECT id AS identity_resolution_id, component_id,
       CAST(count(*) OVER (PARTITION BY component_id) AS BIGINT) AS component_size
FROM comp
