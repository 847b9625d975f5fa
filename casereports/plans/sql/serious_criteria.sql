SELECT r.dataset_id, k.criterion, CAST(k.ord AS INTEGER) AS ord,
       CAST(coalesce(CASE k.criterion
         WHEN 'seriousnessdeath' THEN t.c1 WHEN 'seriousnesslifethreatening' THEN t.c2
         WHEN 'seriousnesshospitalization' THEN t.c3 WHEN 'seriousnessdisabling' THEN t.c4
         WHEN 'seriousnesscongenitalanomali' THEN t.c5 WHEN 'seriousnessother' THEN t.c6 END, 0) AS BIGINT) AS n
FROM registry r
CROSS JOIN (VALUES ('seriousnessdeath', 1), ('seriousnesslifethreatening', 2), ('seriousnesshospitalization', 3),
                   ('seriousnessdisabling', 4), ('seriousnesscongenitalanomali', 5), ('seriousnessother', 6)) k(criterion, ord)
LEFT JOIN (SELECT dataset_id,
                  count(*) FILTER (WHERE lower(seriousnessdeath) = 'yes') AS c1,
                  count(*) FILTER (WHERE lower(seriousnesslifethreatening) = 'yes') AS c2,
                  count(*) FILTER (WHERE lower(seriousnesshospitalization) = 'yes') AS c3,
                  count(*) FILTER (WHERE lower(seriousnessdisabling) = 'yes') AS c4,
                  count(*) FILTER (WHERE lower(seriousnesscongenitalanomali) = 'yes') AS c5,
                  count(*) FILTER (WHERE lower(seriousnessother) = 'yes') AS c6
           FROM cases GROUP BY dataset_id) t USING (dataset_id)
WHERE list_contains(r.present_columns, k.criterion)
