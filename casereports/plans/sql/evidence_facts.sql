SELECT dataset_id, 'reporting_period' AS metric, CAST(o AS INTEGER) AS ord, label, CAST(NULL AS BIGINT) AS n, text
FROM (SELECT d.dataset_id,
             unnest([1, 2]) AS o, unnest(['start_date', 'end_date']) AS label,
             unnest([coalesce(strftime(p.s, '%B %d, %Y'), 'Unknown'), coalesce(strftime(p.e, '%B %d, %Y'), 'Unknown')]) AS text
      FROM safety_datasets d
      LEFT JOIN (SELECT dataset_id, min(receive_date) AS s, max(receive_date) AS e FROM prepared_rows GROUP BY 1) p
        USING (dataset_id))
UNION ALL
SELECT dataset_id, 'case_volume', CAST(o AS INTEGER), label, CAST(n AS BIGINT), CAST(NULL AS VARCHAR)
FROM (SELECT d.dataset_id, unnest([1, 2, 3]) AS o,
             unnest(['total_cases', 'serious_cases', 'non_serious_cases']) AS label,
             unnest([coalesce(t.total, 0), coalesce(t.serious, 0), coalesce(t.total, 0) - coalesce(t.serious, 0)]) AS n
      FROM safety_datasets d
      LEFT JOIN (SELECT dataset_id, count(*) AS total, count(*) FILTER (WHERE is_serious) AS serious
                 FROM cases GROUP BY 1) t USING (dataset_id))
UNION ALL
SELECT dataset_id, 'age_groups', ord, age_group, n, NULL FROM ({age_distribution})
UNION ALL
SELECT dataset_id, 'sex', ord, patient_patientsex, n, NULL FROM ({sex_distribution})
UNION ALL
SELECT dataset_id, 'top_countries', ord, occurcountry, n, NULL FROM ({top_countries})
UNION ALL
SELECT dataset_id, 'top_reactions', ord, reaction, n, NULL FROM ({top_reactions}) WHERE ord <= 5
UNION ALL
SELECT dataset_id, 'top_serious_reactions', ord, reaction, n, NULL FROM ({top_serious_reactions}) WHERE ord <= 5
UNION ALL
SELECT dataset_id, 'outcomes', ord, outcome, n, NULL FROM ({outcome_distribution})
UNION ALL
SELECT dataset_id, 'serious_criteria', ord, criterion, n, NULL FROM ({serious_criteria})
