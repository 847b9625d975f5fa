SELECT d.dataset_id, r.patient_reaction_reactionmeddrapt AS reaction, d.product_name, d.period_end,
       count(*) FILTER (WHERE r.is_serious AND r.dataset_id = d.dataset_id) AS serious_interval,
       count(*) FILTER (WHERE NOT r.is_serious AND r.dataset_id = d.dataset_id) AS non_serious_interval,
       count(*) FILTER (WHERE r.is_serious) AS serious_cumulative,
       count(*) FILTER (WHERE NOT r.is_serious) AS non_serious_cumulative
FROM safety_datasets d
JOIN safety_datasets h ON h.product_name = d.product_name AND h.period_end <= d.period_end
JOIN prepared_rows r ON r.dataset_id = h.dataset_id
WHERE r.patient_reaction_reactionmeddrapt IS NOT NULL
GROUP BY ALL
