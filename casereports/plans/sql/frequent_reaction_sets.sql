, case_sets AS (
  SELECT d.product_name, r.dataset_id, r.safetyreportid,
         coalesce(list_sort(list(DISTINCT r.patient_reaction_reactionmeddrapt) FILTER (WHERE r.patient_reaction_reactionmeddrapt IS NOT NULL)), CAST([] AS VARCHAR[])) AS held
  FROM prepared_rows r JOIN safety_datasets d USING (dataset_id) WHERE r.safetyreportid IS NOT NULL GROUP BY ALL
),
sizes AS (SELECT product_name, count(*) AS n FROM case_sets GROUP BY 1),
alone AS (SELECT product_name, reaction, count(*) AS n FROM (SELECT product_name, unnest(held) AS reaction FROM case_sets) GROUP BY 1, 2),
frequent AS (SELECT a.* FROM alone a JOIN sizes s USING (product_name) WHERE a.n >= 5 AND a.n >= 0.01 * s.n),
common AS (
  SELECT c.product_name, c.dataset_id, c.safetyreportid, list_sort(list(f.reaction)) AS held
  FROM (SELECT *, unnest(held) AS reaction FROM case_sets) c JOIN frequent f ON f.product_name = c.product_name AND f.reaction = c.reaction GROUP BY 1, 2, 3
),
subsets AS (
  SELECT product_name, list_filter(held, lambda x, i: (mask >> (i - 1)::INT) & 1 = 1) AS reactions
  FROM (SELECT *, unnest(generate_series(0, (1::BIGINT << len(held)::INT) - 1)) AS mask FROM common)
),
counted AS (SELECT product_name, reactions, count(*) AS n_cases FROM subsets WHERE len(reactions) >= 2 GROUP BY 1, 2)
SELECT c.product_name, c.reactions, c.n_cases, c.n_cases / any_value(s.n) / product(a.n / s.n) AS lift
FROM (SELECT *, unnest(reactions) AS reaction FROM counted) c JOIN sizes s USING (product_name)
JOIN alone a ON a.product_name = c.product_name AND a.reaction = c.reaction
WHERE c.n_cases >= 5 AND c.n_cases >= 0.01 * s.n GROUP BY 1, 2, 3
