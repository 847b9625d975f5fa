SELECT * FROM raw_rows
