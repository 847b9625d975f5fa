SELECT d.dataset_id, p.start_date, p.end_date,
       coalesce(strftime(p.start_date, '%B %d, %Y'), 'Unknown') AS start_text,
       coalesce(strftime(p.end_date, '%B %d, %Y'), 'Unknown') AS end_text
FROM safety_datasets d
LEFT JOIN (SELECT dataset_id, min(receive_date) AS start_date, max(receive_date) AS end_date
           FROM prepared_rows GROUP BY dataset_id) p USING (dataset_id)
