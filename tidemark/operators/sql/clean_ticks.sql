SELECT * FROM clean_rows
