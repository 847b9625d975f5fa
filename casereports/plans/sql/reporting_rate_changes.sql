, dated AS (
  SELECT product_name, date_trunc('week', receive_date)::DATE AS week, dataset_id, safetyreportid
  FROM cases JOIN safety_datasets USING (dataset_id) WHERE receive_date IS NOT NULL
),
named AS (
  SELECT DISTINCT c.product_name, c.week, c.dataset_id, c.safetyreportid, r.patient_reaction_reactionmeddrapt AS reaction
  FROM dated c JOIN prepared_rows r ON r.dataset_id = c.dataset_id AND r.safetyreportid IS NOT DISTINCT FROM c.safetyreportid
  WHERE r.patient_reaction_reactionmeddrapt IS NOT NULL
),
splits AS (
  SELECT w.product_name, w.week, count(*) FILTER (WHERE c.week < w.week) AS t1, count(*) FILTER (WHERE c.week >= w.week) AS t2
  FROM (SELECT DISTINCT product_name, week FROM dated) w JOIN dated c USING (product_name) GROUP BY 1, 2
),
per_week AS (SELECT product_name, reaction, week, count(*) AS k FROM named GROUP BY 1, 2, 3),
counted AS (
  SELECT s.product_name, n.reaction, s.week, s.t1::DOUBLE AS t1, s.t2::DOUBLE AS t2,
         coalesce(sum(n.k) FILTER (WHERE n.week < s.week), 0)::DOUBLE AS k1, coalesce(sum(n.k) FILTER (WHERE n.week >= s.week), 0)::DOUBLE AS k2
  FROM splits s JOIN per_week n USING (product_name) WHERE s.t1 > 0 GROUP BY 1, 2, 3, 4, 5
),
scored AS (
  SELECT *, 2 * (CASE WHEN k1 > 0 THEN k1 * ln(k1 / t1) ELSE 0 END + CASE WHEN t1 > k1 THEN (t1 - k1) * ln((t1 - k1) / t1) ELSE 0 END
               + CASE WHEN k2 > 0 THEN k2 * ln(k2 / t2) ELSE 0 END + CASE WHEN t2 > k2 THEN (t2 - k2) * ln((t2 - k2) / t2) ELSE 0 END
               - CASE WHEN k1 + k2 > 0 THEN (k1 + k2) * ln((k1 + k2) / (t1 + t2)) ELSE 0 END
               - CASE WHEN t1 + t2 > k1 + k2 THEN (t1 + t2 - k1 - k2) * ln((t1 + t2 - k1 - k2) / (t1 + t2)) ELSE 0 END) AS score
  FROM counted
),
highest AS (SELECT *, max(score) OVER (PARTITION BY product_name, reaction) AS best FROM scored)
SELECT product_name, reaction, min(week) AS change_week, arg_min(k1 / t1, week) AS rate_before, arg_min(k2 / t2, week) AS rate_after,
       arg_min(score, week) AS score
FROM highest WHERE best >= 15 AND score >= best - 1e-9 GROUP BY 1, 2
