SELECT * FROM health_rows
