SELECT * FROM prepared_rows
