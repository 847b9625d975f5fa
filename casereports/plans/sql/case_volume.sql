SELECT d.dataset_id,
       CAST(coalesce(t.total, 0) AS BIGINT) AS total_cases,
       CAST(coalesce(t.serious, 0) AS BIGINT) AS serious_cases,
       CAST(coalesce(t.total, 0) - coalesce(t.serious, 0) AS BIGINT) AS non_serious_cases
FROM safety_datasets d
LEFT JOIN (SELECT dataset_id, count(*) AS total, count(*) FILTER (WHERE is_serious) AS serious
           FROM cases GROUP BY dataset_id) t USING (dataset_id)
