-- Patients inserted, updated or deleted between the feed snapshots at 2024-01-01 and the run instant.
WITH snap AS (
  SELECT *, count(*) OVER (PARTITION BY snapshot, patient_id) AS versions,
         row_number() OVER (PARTITION BY snapshot, patient_id ORDER BY _ingested_at DESC, effective_date DESC NULLS LAST,
              _file_name DESC, mrn NULLS LAST, first_name NULLS LAST, last_name NULLS LAST, date_of_birth NULLS LAST,
              gender NULLS LAST, address_line1 NULLS LAST, city NULLS LAST, state NULLS LAST, zip_code NULLS LAST,
              phone NULLS LAST, email NULLS LAST, ssn NULLS LAST, insurance_id NULLS LAST,
              primary_care_provider NULLS LAST, emergency_contact_name NULLS LAST,
              emergency_contact_phone NULLS LAST, source_system NULLS LAST, effective_date NULLS LAST,
              created_at NULLS LAST) AS rn
  FROM (SELECT 'old' AS snapshot, * FROM patient_feed
        WHERE patient_id IS NOT NULL AND _ingested_at < TIMESTAMPTZ '2024-01-01 00:00:00+00'
        UNION ALL
        SELECT 'new', * FROM patient_feed
        WHERE patient_id IS NOT NULL AND _ingested_at < TIMESTAMPTZ '2024-04-15 00:00:00+00')
),
o AS (SELECT * FROM snap WHERE snapshot = 'old' AND rn = 1),
n AS (SELECT * FROM snap WHERE snapshot = 'new' AND rn = 1),
j AS (
  SELECT coalesce(o.patient_id, n.patient_id) AS patient_id, o.patient_id IS NOT NULL AS in_old,
         n.patient_id IS NOT NULL AS in_new,
         list_filter([
           CASE WHEN o.address_line1 IS DISTINCT FROM n.address_line1 THEN 'address_line1' END,
           CASE WHEN o.city IS DISTINCT FROM n.city THEN 'city' END,
           CASE WHEN o.created_at IS DISTINCT FROM n.created_at THEN 'created_at' END,
           CASE WHEN o.date_of_birth IS DISTINCT FROM n.date_of_birth THEN 'date_of_birth' END,
           CASE WHEN o.effective_date IS DISTINCT FROM n.effective_date THEN 'effective_date' END,
           CASE WHEN o.email IS DISTINCT FROM n.email THEN 'email' END,
           CASE WHEN o.emergency_contact_name IS DISTINCT FROM n.emergency_contact_name THEN 'emergency_contact_name' END,
           CASE WHEN o.emergency_contact_phone IS DISTINCT FROM n.emergency_contact_phone THEN 'emergency_contact_phone' END,
           CASE WHEN o.first_name IS DISTINCT FROM n.first_name THEN 'first_name' END,
           CASE WHEN o.gender IS DISTINCT FROM n.gender THEN 'gender' END,
           CASE WHEN o.insurance_id IS DISTINCT FROM n.insurance_id THEN 'insurance_id' END,
           CASE WHEN o.last_name IS DISTINCT FROM n.last_name THEN 'last_name' END,
           CASE WHEN o.mrn IS DISTINCT FROM n.mrn THEN 'mrn' END,
           CASE WHEN o.phone IS DISTINCT FROM n.phone THEN 'phone' END,
           CASE WHEN o.primary_care_provider IS DISTINCT FROM n.primary_care_provider THEN 'primary_care_provider' END,
           CASE WHEN o.source_system IS DISTINCT FROM n.source_system THEN 'source_system' END,
           CASE WHEN o.ssn IS DISTINCT FROM n.ssn THEN 'ssn' END,
           CASE WHEN o.state IS DISTINCT FROM n.state THEN 'state' END,
           CASE WHEN o.versions IS DISTINCT FROM n.versions THEN 'versions' END,
           CASE WHEN o.zip_code IS DISTINCT FROM n.zip_code THEN 'zip_code' END], lambda x: x IS NOT NULL) AS diff
  FROM o FULL OUTER JOIN n ON o.patient_id = n.patient_id
)
SELECT patient_id,
       CASE WHEN NOT in_old THEN 'insert' WHEN NOT in_new THEN 'delete' ELSE 'update' END AS _change_type,
       CASE WHEN in_old AND in_new THEN diff ELSE CAST([] AS VARCHAR[]) END AS changed_columns
FROM j WHERE NOT in_old OR NOT in_new OR len(diff) > 0
