  SELECT 'patients' AS entity, patient_id AS record_id, 'patient_id' AS field, 'invalid_prefix' AS error
    FROM patient_feed WHERE NOT coalesce(starts_with(patient_id, 'PAT_'), false)
  UNION ALL SELECT 'patients', patient_id, f, 'missing' FROM patient_feed,
    (VALUES ('patient_id'), ('first_name'), ('last_name'), ('date_of_birth')) v(f)
    WHERE NOT coalesce(length(CASE f WHEN 'patient_id' THEN patient_id WHEN 'first_name' THEN first_name
                                      WHEN 'last_name' THEN last_name ELSE date_of_birth END) > 0, false)
  UNION ALL SELECT 'claims', claim_id, 'claim_id', 'invalid_prefix' FROM claim_feed
    WHERE NOT coalesce(starts_with(claim_id, 'CLM_'), false)
  UNION ALL SELECT 'claims', claim_id, 'patient_id', 'invalid_prefix' FROM claim_feed
    WHERE NOT coalesce(starts_with(patient_id, 'PAT_'), false)
  UNION ALL SELECT 'claims', claim_id, f, 'missing' FROM claim_feed,
    (VALUES ('claim_id'), ('patient_id'), ('claim_amount')) v(f)
    WHERE NOT coalesce(length(CASE f WHEN 'claim_id' THEN claim_id WHEN 'patient_id' THEN patient_id
                                      ELSE claim_amount END) > 0, false)
  UNION ALL SELECT 'medical_events', event_id, 'event_id', 'invalid_prefix' FROM medical_event_feed
    WHERE NOT coalesce(starts_with(event_id, 'EVT_'), false)
  UNION ALL SELECT 'medical_events', event_id, 'patient_id', 'invalid_prefix' FROM medical_event_feed
    WHERE NOT coalesce(starts_with(patient_id, 'PAT_'), false)
  UNION ALL SELECT 'medical_events', event_id, f, 'missing' FROM medical_event_feed,
    (VALUES ('event_id'), ('patient_id'), ('event_date')) v(f)
    WHERE NOT coalesce(length(CASE f WHEN 'event_id' THEN event_id WHEN 'patient_id' THEN patient_id
                                      ELSE event_date END) > 0, false)
  UNION ALL SELECT 'patients', NULL, NULL, 'empty_input' WHERE (SELECT count(*) FROM patient_feed) = 0
  UNION ALL SELECT 'claims', NULL, NULL, 'empty_input' WHERE (SELECT count(*) FROM claim_feed) = 0
  UNION ALL SELECT 'medical_events', NULL, NULL, 'empty_input' WHERE (SELECT count(*) FROM medical_event_feed) = 0
