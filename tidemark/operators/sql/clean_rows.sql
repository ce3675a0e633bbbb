SELECT
  event_id, symbol, event_time, price, volume, bid, ask, exchange, sequence_number,
  producer_time, anomaly_hint, ingestion_time, source_type, topic, "partition", "offset",
  ask - bid AS spread,
  (ask + bid) / 2.0 AS mid_price,
  price * volume AS notional_value,
  epoch_us(ingestion_time) // 1000000 - epoch_us(event_time) // 1000000 AS event_delay_seconds,
  (SELECT now FROM clock) AS silver_processed_time
FROM (
  SELECT *, row_number() OVER (
    PARTITION BY event_id
    ORDER BY producer_time IS NULL, producer_time, ingestion_time, raw_json,
             source_type NULLS FIRST, topic NULLS FIRST, "partition" NULLS FIRST, "offset" NULLS FIRST
  ) AS copy_rank
  FROM valid_rows
)
WHERE copy_rank = 1
