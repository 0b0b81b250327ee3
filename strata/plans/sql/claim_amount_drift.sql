-- Claim amount bands in the latest 90 days against the 90 days before, with total variation distance.
WITH
-- include: _gold.sql
tagged AS (
  SELECT CASE WHEN claim_date >= p.as_of_date - 180 AND claim_date < p.as_of_date - 90 THEN 'old'
              WHEN claim_date >= p.as_of_date - 90 AND claim_date < p.as_of_date THEN 'new' END AS side,
         CASE WHEN claim_amount >= 5000 THEN '5000+' WHEN claim_amount >= 2500 THEN '2500-5000'
              WHEN claim_amount >= 1000 THEN '1000-2500' WHEN claim_amount >= 500 THEN '500-1000'
              WHEN claim_amount >= 250 THEN '250-500' WHEN claim_amount >= 100 THEN '100-250'
              WHEN claim_amount >= 0 THEN '0-100' END AS band
  FROM gold_claims, params p
),
counts AS (
  SELECT band, count_if(side = 'old') AS old_count, count_if(side = 'new') AS new_count
  FROM tagged WHERE side IS NOT NULL GROUP BY band
),
shares AS (
  SELECT band, old_count, new_count,
         CASE WHEN sum(old_count) OVER () > 0 THEN old_count / sum(old_count) OVER () ELSE 0.0 END AS old_share,
         CASE WHEN sum(new_count) OVER () > 0 THEN new_count / sum(new_count) OVER () ELSE 0.0 END AS new_share
  FROM counts
)
SELECT band, CAST(old_count AS BIGINT) AS old_count, CAST(new_count AS BIGINT) AS new_count, old_share, new_share,
       abs(new_share - old_share) AS abs_diff, sum(abs(new_share - old_share)) OVER () / 2.0 AS tvd
FROM shares
