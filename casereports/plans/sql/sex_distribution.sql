SELECT dataset_id, patient_patientsex, n,
       CAST(row_number() OVER (PARTITION BY dataset_id ORDER BY n DESC, patient_patientsex ASC NULLS LAST) AS INTEGER) AS ord
FROM (SELECT c.dataset_id, c.patient_patientsex, CAST(count(*) AS BIGINT) AS n
      FROM cases c JOIN registry r USING (dataset_id)
      WHERE list_contains(r.present_columns, 'patient_patientsex')
      GROUP BY c.dataset_id, c.patient_patientsex)
