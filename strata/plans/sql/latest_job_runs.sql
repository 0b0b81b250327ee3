-- The ten most recent runs of pipelines whose name matches the pattern.
SELECT pipeline_id, update_id, pipeline_name, execution_time_ms, "timestamp"
FROM job_runs WHERE pipeline_name LIKE '%healthcare_medallion%'
ORDER BY "timestamp" DESC, update_id DESC LIMIT 10
