SELECT * FROM (
  SELECT dataset_id, reaction, n,
         CAST(row_number() OVER (PARTITION BY dataset_id ORDER BY n DESC, reaction ASC) AS INTEGER) AS ord
  FROM (SELECT dataset_id, patient_reaction_reactionmeddrapt AS reaction, CAST(count(*) AS BIGINT) AS n
        FROM prepared_rows WHERE patient_reaction_reactionmeddrapt IS NOT NULL GROUP BY ALL))
WHERE ord <= 10
