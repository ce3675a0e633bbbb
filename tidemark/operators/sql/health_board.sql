SELECT symbol, latest_event_time, last_price, total_events, total_volume, total_anomalies, max_event_delay_seconds, freshness_status
FROM health_rows ORDER BY symbol
