params AS (
  SELECT TIMESTAMPTZ '2024-04-15 00:00:00+00' AS as_of,
         DATE '2024-04-15' AS as_of_date,
         'PATIENT_SALT_2024' AS salt,
         'dev' AS env
),
