SELECT window_start, window_end, symbol,
  max(CASE WHEN first_rank = 1 THEN price END) AS open,
  max(price) AS high, min(price) AS low,
  max(CASE WHEN last_rank = 1 THEN price END) AS close,
  CAST(sum(volume) AS BIGINT) AS volume,
  count(*) AS trade_count,
  least(greatest(CAST(sum(CAST(price AS DECIMAL(20, 8)) * CAST(volume AS DECIMAL(17, 0))) AS DOUBLE) / sum(volume), min(price)), max(price)) AS vwap
FROM (
  SELECT *,
    row_number() OVER (PARTITION BY window_start, symbol ORDER BY event_time, coalesce(sequence_number, -1), event_id) AS first_rank,
    row_number() OVER (PARTITION BY window_start, symbol ORDER BY event_time DESC, coalesce(sequence_number, -1) DESC, event_id DESC) AS last_rank
  FROM (
    SELECT *,
      make_timestamp(CAST(floor(epoch_us(event_time) / 60000000) AS BIGINT) * 60000000) AS window_start,
      make_timestamp(CAST(floor(epoch_us(event_time) / 60000000) AS BIGINT) * 60000000 + 60000000) AS window_end
    FROM clean_rows
  )
)
GROUP BY window_start, window_end, symbol
