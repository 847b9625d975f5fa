, case_features AS (
  SELECT DISTINCT d.product_name, struct_pack(d := c.dataset_id, c := c.safetyreportid) AS case_key, f.feature
  FROM cases c JOIN safety_datasets d USING (dataset_id), LATERAL (
    SELECT unnest(['received ' || c.receive_date::VARCHAR, 'age ' || c.age::VARCHAR, 'sex ' || lower(trim(c.patient_patientsex)),
                   'country ' || lower(trim(c.occurcountry))]) AS feature) f
  WHERE c.safetyreportid IS NOT NULL AND f.feature IS NOT NULL
  UNION
  SELECT d.product_name, struct_pack(d := r.dataset_id, c := r.safetyreportid), 'reaction ' || lower(trim(r.patient_reaction_reactionmeddrapt))
  FROM prepared_rows r JOIN safety_datasets d USING (dataset_id)
  WHERE r.safetyreportid IS NOT NULL AND r.patient_reaction_reactionmeddrapt IS NOT NULL
),
product_sizes AS (
  SELECT product_name, count(*) AS n FROM cases JOIN safety_datasets USING (dataset_id) WHERE safetyreportid IS NOT NULL GROUP BY 1
),
weighted AS (
  SELECT *, log2(n / count(*) OVER (PARTITION BY product_name, feature)) AS weight FROM case_features JOIN product_sizes USING (product_name)
),
totals AS (SELECT product_name, case_key, sum(weight) AS total FROM weighted GROUP BY 1, 2),
shared AS (
  SELECT a.product_name, a.case_key AS one, b.case_key AS other, sum(a.weight) AS shared_weight, any_value(a.n) AS n
  FROM weighted a JOIN weighted b ON a.product_name = b.product_name AND a.feature = b.feature AND a.case_key < b.case_key
  GROUP BY 1, 2, 3
)
SELECT one.d AS dataset_id, one.c AS safetyreportid, other.d AS other_dataset_id, other.c AS other_safetyreportid, shared_weight,
       shared_weight / (x.total + y.total - shared_weight) AS similarity
FROM shared s JOIN totals x ON x.product_name = s.product_name AND x.case_key = one JOIN totals y ON y.product_name = s.product_name AND y.case_key = other
WHERE shared_weight >= log2(n) AND shared_weight >= 0.8 * (x.total + y.total - shared_weight)
