SELECT * FROM bar_rows
