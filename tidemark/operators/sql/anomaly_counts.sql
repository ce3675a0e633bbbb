SELECT anomaly_type, severity, count(*) AS anomaly_count FROM anomaly_rows
GROUP BY anomaly_type, severity ORDER BY anomaly_count DESC, anomaly_type
