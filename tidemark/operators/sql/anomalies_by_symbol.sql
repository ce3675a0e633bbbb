SELECT symbol, count(*) AS total_anomalies FROM anomaly_rows GROUP BY symbol
