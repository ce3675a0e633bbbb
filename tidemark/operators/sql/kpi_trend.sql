SELECT window_start, window_end, symbol, trade_count, total_volume, avg_price, min_price, max_price, vwap, avg_spread, max_event_delay_seconds
FROM kpi_rows ORDER BY window_start DESC, symbol
