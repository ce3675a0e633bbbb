SELECT trade_date, symbol, count(*) AS trades, CAST(sum(volume) AS BIGINT) AS volume,
  CAST(sum(CAST(price AS DECIMAL(20, 8)) * CAST(volume AS DECIMAL(17, 0))) AS DOUBLE) AS notional,
  least(greatest(CAST(sum(CAST(price AS DECIMAL(20, 8)) * CAST(volume AS DECIMAL(17, 0))) AS DOUBLE) / sum(volume), min(price)), max(price)) AS vwap,
  max(CASE WHEN first_rank = 1 THEN price END) AS open,
  max(CASE WHEN last_rank = 1 THEN price END) AS close,
  max(price) AS high, min(price) AS low,
  max(CASE WHEN last_rank = 1 THEN price END) / max(CASE WHEN first_rank = 1 THEN price END) - 1 AS day_return
FROM (
  SELECT *,
    row_number() OVER (PARTITION BY trade_date, symbol ORDER BY event_time, coalesce(sequence_number, -1), event_id) AS first_rank,
    row_number() OVER (PARTITION BY trade_date, symbol ORDER BY event_time DESC, coalesce(sequence_number, -1) DESC, event_id DESC) AS last_rank
  FROM (SELECT *, CAST(event_time AS DATE) AS trade_date FROM clean_rows)
)
GROUP BY trade_date, symbol
