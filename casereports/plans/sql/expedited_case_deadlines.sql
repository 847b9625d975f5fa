SELECT dataset_id, safetyreportid, aware_date, (aware_date + 15)::DATE AS due_date, loaded_date,
       loaded_date > (aware_date + 15)::DATE AS is_late
FROM (SELECT dataset_id, safetyreportid,
             min(CASE WHEN regexp_full_match(receiptdate, '[0-9]{8}') THEN try_strptime(receiptdate, '%Y%m%d')
                      WHEN regexp_full_match(receiptdate, '[0-9]{4}-[0-9]{2}-[0-9]{2}')
                      THEN try_strptime(receiptdate, '%Y-%m-%d')
                      WHEN regexp_full_match(receiptdate, '[0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{2}:[0-9]{2}:[0-9]{2}')
                      THEN try_strptime(receiptdate, '%Y-%m-%d %H:%M:%S') END)::DATE AS aware_date,
             (min(loaded_at) AT TIME ZONE 'UTC')::DATE AS loaded_date
      FROM prepared_rows WHERE is_serious GROUP BY dataset_id, safetyreportid)
