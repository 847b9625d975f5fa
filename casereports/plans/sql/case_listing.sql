SELECT c.dataset_id, c.safetyreportid, c.receive_date, c.is_serious, c.age_group,
       c.patient_patientsex, c.occurcountry, a.reactions, a.n_rows
FROM cases c
JOIN (SELECT dataset_id, safetyreportid,
             coalesce(list_sort(list(DISTINCT patient_reaction_reactionmeddrapt)
                                FILTER (WHERE patient_reaction_reactionmeddrapt IS NOT NULL)),
                      CAST([] AS VARCHAR[])) AS reactions,
             count(*) AS n_rows
      FROM prepared_rows GROUP BY dataset_id, safetyreportid) a
  ON c.dataset_id = a.dataset_id AND c.safetyreportid IS NOT DISTINCT FROM a.safetyreportid
