-- Records reachable from each record within three directed link hops, with the fewest hops.
WITH e AS (
  SELECT DISTINCT source_identity_resolution_id AS s, target_identity_resolution_id AS t FROM identity_links
  WHERE target_identity_resolution_id IS NOT NULL AND source_identity_resolution_id <> target_identity_resolution_id
),
paths AS (
  SELECT s, t, 1 AS h FROM e
  UNION ALL SELECT a.s, b.t, 2 FROM e a JOIN e b ON a.t = b.s
  UNION ALL SELECT a.s, c.t, 3 FROM e a JOIN e b ON a.t = b.s JOIN e c ON b.t = c.s
)
SELECT s AS source, t AS target, CAST(min(h) AS INTEGER) AS min_hops FROM paths WHERE s <> t GROUP BY s, t
