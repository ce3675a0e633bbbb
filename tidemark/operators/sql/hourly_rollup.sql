SELECT make_timestamp(CAST(floor(epoch_us(window_start) / 3600000000) AS BIGINT) * 3600000000) AS hour_start, symbol,
  CAST(sum(trade_count) AS BIGINT) AS trade_count, CAST(sum(total_volume) AS BIGINT) AS total_volume,
  least(greatest(CAST(sum(CAST(avg_price * trade_count AS DECIMAL(28, 8))) AS DOUBLE) / sum(trade_count), min(min_price)), max(max_price)) AS avg_price, min(min_price) AS min_price, max(max_price) AS max_price,
  least(greatest(CAST(sum(CAST(vwap * total_volume AS DECIMAL(28, 8))) AS DOUBLE) / sum(total_volume), min(min_price)), max(max_price)) AS vwap, max(max_event_delay_seconds) AS max_event_delay_seconds
FROM kpi_rows GROUP BY 1, 2
