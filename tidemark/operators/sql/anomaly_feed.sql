SELECT event_time, symbol, anomaly_type, observed_value, threshold, severity, anomaly_hint, event_id
FROM anomaly_rows ORDER BY event_time DESC, event_id, anomaly_type
