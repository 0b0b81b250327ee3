-- include: _params.sql
identity_bronze AS (
  SELECT DISTINCT identity_resolution_id, entity_id, entity_type, identity_resolution_type, identity_resolution_data,
         confidence_score, effective_from, effective_to, source_system
  FROM identity_records, params p
  WHERE coalesce(length(identity_resolution_id) > 0, false) AND entity_id IS NOT NULL AND entity_type IS NOT NULL
    AND coalesce(effective_from <= p.as_of, false)
),
identity_flat AS (
  SELECT identity_resolution_id, entity_id, entity_type, identity_resolution_type,
         identity_resolution_data.patient_id AS data_patient_id,
         identity_resolution_data.medical_record_number AS data_medical_record_number,
         identity_resolution_data.diagnosis_code AS data_diagnosis_code,
         identity_resolution_data.care_provider AS data_care_provider,
         identity_resolution_data.clinical_outcome_score AS data_clinical_outcome_score,
         identity_resolution_data.emergency_visit AS data_emergency_visit,
         identity_resolution_data.readmission_risk AS data_readmission_risk,
         identity_resolution_data.care_gap_days AS data_care_gap_days,
         identity_resolution_data.medication_adherence AS data_medication_adherence,
         confidence_score, effective_from, effective_to, source_system, identity_resolution_data
  FROM identity_bronze
),
identity_scored AS (
  SELECT *,
         (6 * CASE WHEN source_system IN ('EHR_SYSTEM', 'ADT_SYSTEM') THEN 9
                   WHEN source_system IN ('LAB_SYSTEM', 'PHARMACY_SYSTEM') THEN 7 ELSE 5 END
          + 10 * (CAST(data_patient_id IS NOT NULL AS INTEGER) + CAST(data_medical_record_number IS NOT NULL AS INTEGER)
                  + CAST(data_diagnosis_code IS NOT NULL AS INTEGER) + CAST(data_care_provider IS NOT NULL AS INTEGER)))
         / CAST(100.0 AS DOUBLE) AS calc
  FROM identity_flat
),
identity_resolved AS (
  SELECT identity_resolution_id,
         coalesce('MRN_' || data_medical_record_number, entity_id) AS entity_id,
         entity_type, identity_resolution_type, data_patient_id, data_medical_record_number, data_diagnosis_code,
         data_care_provider, data_clinical_outcome_score, data_emergency_visit, data_readmission_risk,
         data_care_gap_days, data_medication_adherence,
         CASE WHEN coalesce('MRN_' || data_medical_record_number, entity_id) <> entity_id
              THEN calc * CAST(0.8 AS DOUBLE) ELSE calc END AS confidence_score,
         effective_from, effective_to, source_system, p.as_of AS resolved_at
  FROM (SELECT *, row_number() OVER (PARTITION BY entity_id, identity_resolution_type
                                     ORDER BY effective_from DESC NULLS LAST, calc DESC NULLS LAST,
                                              identity_resolution_id ASC NULLS LAST) AS __rn
        FROM identity_scored) s, params p
  WHERE __rn = 1
),
identity_enriched AS (
  SELECT r.*, coalesce(n.cnt, 0) AS relationship_count, n.avg_conf AS avg_related_confidence,
         coalesce(n.cnt * n.avg_conf, 0.0) AS centrality_score,
         (epoch_us(p.as_of) - epoch_us(r.effective_from)) / CAST(3600000000.0 AS DOUBLE) AS age_hours
  FROM identity_resolved r
  LEFT JOIN (
    SELECT l.source_identity_resolution_id AS id, count(*) AS cnt, avg(t.confidence_score) AS avg_conf
    FROM identity_links l JOIN identity_resolved t ON t.identity_resolution_id = l.target_identity_resolution_id
    GROUP BY l.source_identity_resolution_id
  ) n ON n.id = r.identity_resolution_id, params p
),
