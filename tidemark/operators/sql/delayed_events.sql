SELECT event_id, symbol, event_time, anomaly_type, observed_value, threshold, severity, anomaly_hint
FROM anomaly_rows WHERE anomaly_type = 'delayed_event'
