-- with raw_rows = landed_raw_source
-- with clock = increment_clock_source
SELECT
  event_id, symbol, event_time, price, volume, bid, ask, exchange, sequence_number, producer_time, anomaly_hint,
  ingestion_time, source_type, topic, "partition", "offset", spread, mid_price, notional_value, event_delay_seconds,
  CASE WHEN ingestion_time = (SELECT now FROM clock) THEN (SELECT now FROM clock)
       ELSE (SELECT now FROM clock) - INTERVAL 1 HOUR END AS silver_processed_time
FROM clean_rows
