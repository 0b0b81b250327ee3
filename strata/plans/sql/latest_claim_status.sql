-- Per claim: deliveries, first and last delivery, latest standard status and distinct statuses.
WITH s AS (
  SELECT claim_id, _ingested_at, _file_name,
         CASE WHEN upper(claim_status) IN ('SUBMITTED', 'SUBMIT', 'NEW') THEN 'submitted'
              WHEN upper(claim_status) IN ('APPROVED', 'APPROVE', 'ACCEPTED') THEN 'approved'
              WHEN upper(claim_status) IN ('DENIED', 'DENY', 'REJECTED') THEN 'denied'
              WHEN upper(claim_status) IN ('PAID', 'PAYMENT', 'COMPLETE') THEN 'paid'
              ELSE claim_status END AS status
  FROM claim_feed WHERE claim_id IS NOT NULL
),
ranked AS (
  SELECT *, row_number() OVER (PARTITION BY claim_id ORDER BY _ingested_at DESC, _file_name DESC NULLS LAST,
                                                              status DESC NULLS LAST) AS rn
  FROM s
)
SELECT claim_id, CAST(count(*) AS BIGINT) AS deliveries, min(_ingested_at) AS first_ingested_at,
       max(_ingested_at) AS last_ingested_at, max(CASE WHEN rn = 1 THEN status END) AS latest_status,
       CAST(count(DISTINCT status) AS BIGINT) AS distinct_statuses
FROM ranked GROUP BY claim_id
