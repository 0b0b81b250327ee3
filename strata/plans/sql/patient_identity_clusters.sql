-- Patient ids linked transitively by shared MRN (per source), SSN, or name and birth date.
WITH RECURSIVE rows AS (SELECT * FROM patient_feed WHERE patient_id IS NOT NULL),
keys AS (
  SELECT DISTINCT patient_id, 'mrn' AS kind, mrn || chr(31) || source_system AS k FROM rows
    WHERE coalesce(length(mrn) > 0, false) AND source_system IS NOT NULL
  UNION SELECT patient_id, 'ssn', trim(replace(ssn, '-', '')) FROM rows WHERE coalesce(length(trim(replace(ssn, '-', ''))) > 0, false)
  UNION SELECT patient_id, 'name_dob', lower(trim(first_name)) || chr(31) || lower(trim(last_name)) || chr(31) || date_of_birth
    FROM rows WHERE coalesce(length(lower(trim(first_name))) > 0 AND length(lower(trim(last_name))) > 0
                             AND length(date_of_birth) > 0, false)
),
links AS (SELECT DISTINCT a.patient_id AS x, b.patient_id AS y, a.kind FROM keys a JOIN keys b ON a.kind = b.kind AND a.k = b.k
          WHERE a.patient_id <> b.patient_id),
nodes AS (SELECT DISTINCT patient_id FROM rows),
reach(a, b) AS (SELECT patient_id, patient_id FROM nodes UNION SELECT r.a, l.y FROM reach r JOIN links l ON r.b = l.x),
comp AS (SELECT a AS patient_id, min(b) AS cluster_id FROM reach GROUP BY a),
matched AS (SELECT x AS patient_id, list_sort(list(DISTINCT kind)) AS matched_on FROM links GROUP BY x)
SELECT c.patient_id, c.cluster_id, CAST(count(*) OVER (PARTITION BY c.cluster_id) AS BIGINT) AS cluster_size,
       coalesce(m.matched_on, CAST([] AS VARCHAR[])) AS matched_on
FROM comp c LEFT JOIN matched m ON m.patient_id = c.patient_id
