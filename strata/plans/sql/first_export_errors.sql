-- The first ten export validation errors in a fixed order and how many more remain.
WITH errs AS (
-- include: _export_errors_body.sql
)
SELECT entity, record_id, field, error, CAST((SELECT count(*) FROM errs) - least((SELECT count(*) FROM errs), 10) AS BIGINT) AS remaining
FROM errs ORDER BY entity, record_id NULLS FIRST, field, error LIMIT 10
