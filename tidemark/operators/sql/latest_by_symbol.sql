SELECT symbol, latest_event_time, last_price, total_events, total_volume, max_event_delay_seconds FROM health_rows
