SELECT dataset_id, outcome, n,
       CAST(row_number() OVER (PARTITION BY dataset_id ORDER BY n DESC, outcome ASC) AS INTEGER) AS ord
FROM (SELECT dataset_id, patient_reaction_reactionoutcome AS outcome, CAST(count(*) AS BIGINT) AS n
      FROM prepared_rows WHERE patient_reaction_reactionoutcome IS NOT NULL GROUP BY ALL)
