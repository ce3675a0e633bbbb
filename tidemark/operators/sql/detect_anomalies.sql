SELECT * FROM anomaly_rows
