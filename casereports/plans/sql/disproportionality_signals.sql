, case_reactions AS (
  SELECT DISTINCT d.product_name, struct_pack(d := r.dataset_id, c := r.safetyreportid) AS case_key,
         r.patient_reaction_reactionmeddrapt AS reaction
  FROM prepared_rows r JOIN safety_datasets d USING (dataset_id)
),
per_product AS (SELECT product_name, count(DISTINCT case_key) AS n FROM case_reactions GROUP BY 1),
per_reaction AS (SELECT reaction, count(DISTINCT case_key) AS n FROM case_reactions GROUP BY 1),
four_cells AS (
  SELECT x.product_name, x.reaction, x.n AS a, p.n - x.n AS b, t.n - x.n AS c,
         (SELECT sum(n)::BIGINT FROM per_product) - p.n - t.n + x.n AS d
  FROM (SELECT product_name, reaction, count(*) AS n FROM case_reactions WHERE reaction IS NOT NULL GROUP BY 1, 2) x
  JOIN per_product p USING (product_name) JOIN per_reaction t USING (reaction)
)
SELECT *, CASE WHEN c > 0 THEN (a / (a + b)) / (c / (c + d)) END AS prr,
       CASE WHEN b > 0 AND c > 0 THEN a::DOUBLE * d / (b::DOUBLE * c) END AS ror,
       CASE WHEN b > 0 AND c > 0 AND d > 0
            THEN exp(ln(a::DOUBLE * d / (b::DOUBLE * c)) - 1.96 * sqrt(1 / a + 1 / b + 1 / c + 1 / d)) END AS ror_lower,
       CASE WHEN b > 0 AND c > 0 AND d > 0
            THEN exp(ln(a::DOUBLE * d / (b::DOUBLE * c)) + 1.96 * sqrt(1 / a + 1 / b + 1 / c + 1 / d)) END AS ror_upper
FROM four_cells
