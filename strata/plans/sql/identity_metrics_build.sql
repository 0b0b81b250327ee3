-- Hourly identity quality and clinical metrics by entity type and record type.
WITH
-- include: _identity.sql
g AS (
  SELECT entity_type, identity_resolution_type, CAST(timezone('UTC', effective_from) AS DATE) AS date_partition,
         CAST(hour(timezone('UTC', effective_from)) AS INTEGER) AS hour_partition,
         count(*) AS total, count(DISTINCT entity_id) AS unique_entities,
         avg(confidence_score) AS avg_confidence, max(confidence_score) AS max_confidence,
         min(confidence_score) AS min_confidence,
         count_if(coalesce(confidence_score >= 0.90, false)) AS hq, count_if(relationship_count >= 2) AS conn,
         count_if(coalesce(age_hours <= 4, false)) AS fresh, avg(relationship_count) AS avg_relationships,
         avg(CASE WHEN data_clinical_outcome_score IS NULL THEN 0.0
                  ELSE TRY_CAST(data_clinical_outcome_score AS DOUBLE) END) AS avg_clinical_outcomes,
         count_if(coalesce(data_emergency_visit = 'true', false)) AS emergency,
         count(DISTINCT data_care_provider) AS unique_providers,
         count_if(coalesce(TRY_CAST(data_readmission_risk AS DOUBLE) > 0.5, false)) AS high_risk
  FROM identity_enriched GROUP BY ALL
)
SELECT entity_type, identity_resolution_type, date_partition, hour_partition,
       CAST(total AS BIGINT) AS total_identity_resolutions, CAST(unique_entities AS BIGINT) AS unique_entities,
       avg_confidence, max_confidence, min_confidence, CAST(hq AS BIGINT) AS high_quality_identity_resolutions,
       CAST(conn AS BIGINT) AS connected_identity_resolutions, CAST(fresh AS BIGINT) AS fresh_identity_resolutions,
       avg_relationships, avg_clinical_outcomes, CAST(emergency AS BIGINT) AS emergency_identity_resolutions,
       CAST(unique_providers AS BIGINT) AS unique_providers, CAST(high_risk AS BIGINT) AS high_risk_patients,
       100.0 * hq / total AS quality_score, 100.0 * conn / total AS connectivity_score,
       100.0 * fresh / total AS freshness_score
FROM g
