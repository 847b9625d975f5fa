SELECT s.source_file, s.dataset_id, s.normalized_headers, s.duplicate_headers,
       len(s.duplicate_headers) = 0 AS accepted,
       CAST(coalesce(c.n_rows, 0) AS BIGINT) AS n_rows,
       list_sort(list_filter(['safetyreportid', 'receivedate', 'serious', 'patient_patientonsetage',
                              'patient_patientsex', 'occurcountry', 'patient_reaction_reactionmeddrapt',
                              'patient_reaction_reactionoutcome', 'seriousnessdeath', 'seriousnesslifethreatening',
                              'seriousnesshospitalization', 'seriousnessdisabling', 'seriousnesscongenitalanomali',
                              'seriousnessother'], lambda x: NOT list_contains(s.normalized_headers, x))) AS missing_columns
FROM file_status s
LEFT JOIN (SELECT source_file, count(DISTINCT row_pos) AS n_rows FROM icsr_rows GROUP BY source_file) c
  USING (source_file)
