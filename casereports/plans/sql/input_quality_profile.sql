SELECT p.dataset_id, k.column_name, CAST(count(*) AS BIGINT) AS n_rows,
       CAST(count(*) FILTER (WHERE CASE k.column_name
            WHEN 'safetyreportid' THEN p.safetyreportid IS NULL
            WHEN 'receivedate' THEN p.receivedate IS NULL
            WHEN 'serious' THEN p.serious IS NULL
            WHEN 'patient_patientonsetage' THEN p.patient_patientonsetage IS NULL
            WHEN 'patient_patientsex' THEN p.patient_patientsex IS NULL
            WHEN 'occurcountry' THEN p.occurcountry IS NULL
            WHEN 'patient_reaction_reactionmeddrapt' THEN p.patient_reaction_reactionmeddrapt IS NULL
            WHEN 'patient_reaction_reactionoutcome' THEN p.patient_reaction_reactionoutcome IS NULL
            WHEN 'seriousnessdeath' THEN p.seriousnessdeath IS NULL
            WHEN 'seriousnesslifethreatening' THEN p.seriousnesslifethreatening IS NULL
            WHEN 'seriousnesshospitalization' THEN p.seriousnesshospitalization IS NULL
            WHEN 'seriousnessdisabling' THEN p.seriousnessdisabling IS NULL
            WHEN 'seriousnesscongenitalanomali' THEN p.seriousnesscongenitalanomali IS NULL
            WHEN 'seriousnessother' THEN p.seriousnessother IS NULL END) AS BIGINT) AS n_missing,
       CAST(count(*) FILTER (WHERE CASE k.column_name
            WHEN 'receivedate' THEN p.receivedate IS NOT NULL AND p.receive_date IS NULL
            WHEN 'patient_patientonsetage' THEN p.patient_patientonsetage IS NOT NULL AND p.age_group IS NULL
            ELSE false END) AS BIGINT) AS n_unparsed,
       coalesce(list_contains(any_value(r.present_columns), k.column_name), false) AS present
FROM prepared_rows p
CROSS JOIN (SELECT unnest(['safetyreportid', 'receivedate', 'serious', 'patient_patientonsetage',
                           'patient_patientsex', 'occurcountry', 'patient_reaction_reactionmeddrapt',
                           'patient_reaction_reactionoutcome', 'seriousnessdeath', 'seriousnesslifethreatening',
                           'seriousnesshospitalization', 'seriousnessdisabling', 'seriousnesscongenitalanomali',
                           'seriousnessother']) AS column_name) k
LEFT JOIN registry r ON r.dataset_id = p.dataset_id
GROUP BY p.dataset_id, k.column_name
