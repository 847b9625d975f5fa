SELECT * EXCLUDE (rn, receipt) FROM (
  SELECT *, row_number() OVER (PARTITION BY dataset_id, safetyreportid
                               ORDER BY version DESC NULLS LAST, receipt DESC NULLS LAST,
                                        loaded_at, source_file, row_pos) AS rn
  FROM (SELECT *,
               CASE WHEN regexp_full_match(trim(safetyreportversion), '[0-9]+')
                    THEN TRY_CAST(trim(safetyreportversion) AS BIGINT) END AS version,
               CASE WHEN regexp_full_match(receiptdate, '[0-9]{8}') THEN CAST(try_strptime(receiptdate, '%Y%m%d') AS DATE)
                    WHEN regexp_full_match(receiptdate, '[0-9]{4}-[0-9]{2}-[0-9]{2}') THEN CAST(try_strptime(receiptdate, '%Y-%m-%d') AS DATE)
                    WHEN regexp_full_match(receiptdate, '[0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{2}:[0-9]{2}:[0-9]{2}')
                    THEN CAST(try_strptime(receiptdate, '%Y-%m-%d %H:%M:%S') AS DATE) END AS receipt
        FROM prepared_rows))
WHERE rn = 1
