-- Identity confidence buckets of the latest week against the week before, with total variation distance.
WITH
-- include: _params.sql
tagged AS (
  SELECT CASE WHEN effective_from >= p.as_of - INTERVAL 14 DAY AND effective_from < p.as_of - INTERVAL 7 DAY THEN 'old'
              WHEN effective_from >= p.as_of - INTERVAL 7 DAY AND effective_from < p.as_of THEN 'new' END AS side,
         CASE WHEN confidence_score IS NULL THEN 'null'
              WHEN confidence_score < 0 OR confidence_score > 1 THEN 'invalid'
              ELSE printf('%.1f', least(floor(confidence_score * 10), 9) / 10.0) END AS bucket
  FROM identity_records, params p
),
counts AS (
  SELECT bucket, count_if(side = 'old') AS old_count, count_if(side = 'new') AS new_count
  FROM tagged WHERE side IS NOT NULL GROUP BY bucket
),
shares AS (
  SELECT bucket, old_count, new_count,
         CASE WHEN sum(old_count) OVER () > 0 THEN old_count / sum(old_count) OVER () ELSE 0.0 END AS old_share,
         CASE WHEN sum(new_count) OVER () > 0 THEN new_count / sum(new_count) OVER () ELSE 0.0 END AS new_share
  FROM counts
)
SELECT bucket, CAST(old_count AS BIGINT) AS old_count, CAST(new_count AS BIGINT) AS new_count, old_share, new_share,
       abs(new_share - old_share) AS abs_diff, sum(abs(new_share - old_share)) OVER () / 2.0 AS tvd
FROM shares
