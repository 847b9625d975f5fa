SELECT * FROM (
  SELECT dataset_id, occurcountry, n,
         CAST(row_number() OVER (PARTITION BY dataset_id ORDER BY n DESC, occurcountry ASC) AS INTEGER) AS ord
  FROM (SELECT dataset_id, occurcountry, CAST(count(*) AS BIGINT) AS n FROM cases
        WHERE occurcountry IS NOT NULL GROUP BY ALL))
WHERE ord <= 5
