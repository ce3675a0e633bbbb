SELECT event_id, symbol, event_time, 'volume_spike' AS anomaly_type, CAST(volume AS DOUBLE) AS observed_value,
       CAST(10000 AS DOUBLE) AS threshold, 'high' AS severity, anomaly_hint, (SELECT now FROM clock) AS gold_processed_time
FROM clean_rows WHERE volume >= 10000.0
UNION ALL
SELECT event_id, symbol, event_time, 'wide_spread', spread / price, CAST(2e-2 AS DOUBLE), 'medium', anomaly_hint, (SELECT now FROM clock)
FROM clean_rows WHERE spread / price >= CAST(2e-2 AS DOUBLE)
UNION ALL
SELECT event_id, symbol, event_time, 'delayed_event', CAST(event_delay_seconds AS DOUBLE), CAST(60 AS DOUBLE), 'medium', anomaly_hint, (SELECT now FROM clock)
FROM clean_rows WHERE event_delay_seconds >= 60.0
UNION ALL
SELECT event_id, symbol, event_time, 'price_jump', price, CAST(NULL AS DOUBLE), 'high', anomaly_hint, (SELECT now FROM clock)
FROM clean_rows WHERE anomaly_hint = 'price_jump'
