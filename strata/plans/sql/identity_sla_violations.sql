-- Resolved identities breaking a service-level rule, with the ordered list of rules broken.
WITH
-- include: _identity.sql
flagged AS (
  SELECT identity_resolution_id, entity_id, identity_resolution_type, confidence_score,
         list_filter([CASE WHEN coalesce(confidence_score < 0.85, false) THEN 'low_confidence' END,
                      CASE WHEN coalesce(age_hours > 4, false) THEN 'stale_identity_resolution' END,
                      CASE WHEN coalesce(TRY_CAST(data_care_gap_days AS INTEGER) > 30
                                         AND regexp_full_match(trim(data_care_gap_days), '[+-]?[0-9]+'), false)
                           THEN 'care_gap_violation' END,
                      CASE WHEN coalesce(TRY_CAST(data_medication_adherence AS DOUBLE) < 0.8, false)
                           THEN 'medication_adherence_violation' END,
                      CASE WHEN relationship_count = 0 AND coalesce(identity_resolution_type = 'care_coordination', false)
                           THEN 'isolated_patient' END], lambda x: x IS NOT NULL) AS sla_violations
  FROM identity_enriched
)
SELECT f.*, p.as_of AS quality_check_timestamp FROM flagged f, params p WHERE len(sla_violations) > 0
