SELECT dataset_id, age_group, n,
       CAST(row_number() OVER (PARTITION BY dataset_id ORDER BY n DESC, age_group ASC NULLS LAST) AS INTEGER) AS ord
FROM (
  SELECT b.dataset_id, b.age_group, CAST(coalesce(c.n, 0) AS BIGINT) AS n
  FROM (SELECT dataset_id, unnest(['0-17', '18-64', '65+']) AS age_group
        FROM registry WHERE list_contains(present_columns, 'patient_patientonsetage')) b
  LEFT JOIN (SELECT dataset_id, age_group, count(*) AS n FROM cases
             WHERE age_group IS NOT NULL GROUP BY ALL) c USING (dataset_id, age_group)
  UNION ALL
  SELECT c.dataset_id, NULL, CAST(count(*) AS BIGINT)
  FROM cases c JOIN registry r USING (dataset_id)
  WHERE c.age_group IS NULL AND list_contains(r.present_columns, 'patient_patientonsetage')
  GROUP BY c.dataset_id
)
