SELECT
  make_timestamp(CAST(floor(epoch_us(event_time) / 60000000) AS BIGINT) * 60000000) AS window_start,
  make_timestamp(CAST(floor(epoch_us(event_time) / 60000000) AS BIGINT) * 60000000 + 60000000) AS window_end,
  symbol,
  count(*) AS trade_count,
  CAST(sum(volume) AS BIGINT) AS total_volume,
  least(greatest(CAST(sum(CAST(price AS DECIMAL(28, 8))) AS DOUBLE) / count(price), min(price)), max(price)) AS avg_price,
  min(price) AS min_price,
  max(price) AS max_price,
  least(greatest(CAST(sum(CAST(price AS DECIMAL(20, 8)) * CAST(volume AS DECIMAL(17, 0))) AS DOUBLE) / sum(volume), min(price)), max(price)) AS vwap,
  least(greatest(CAST(sum(CAST(spread AS DECIMAL(28, 8))) AS DOUBLE) / count(spread), min(spread)), max(spread)) AS avg_spread,
  max(event_delay_seconds) AS max_event_delay_seconds,
  (SELECT now FROM clock) AS gold_processed_time
FROM clean_rows
GROUP BY 1, 2, 3
