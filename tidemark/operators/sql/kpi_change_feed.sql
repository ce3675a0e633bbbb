-- with raw_rows = landed_raw_source
-- with clock = increment_clock_source
SELECT coalesce(a.window_start, b.window_start) AS window_start, coalesce(a.symbol, b.symbol) AS symbol,
  CASE WHEN b.symbol IS NULL THEN 'insert' WHEN a.symbol IS NULL THEN 'delete' ELSE 'update' END AS change_type,
  a.window_end, a.trade_count, a.total_volume, a.avg_price, a.min_price, a.max_price, a.vwap, a.avg_spread,
  a.max_event_delay_seconds
FROM kpi_rows a
FULL OUTER JOIN (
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
    max(epoch_us(ingestion_time) // 1000000 - epoch_us(event_time) // 1000000) AS max_event_delay_seconds
  FROM (
    SELECT *, ask - bid AS spread, row_number() OVER (
      PARTITION BY event_id
      ORDER BY producer_time IS NULL, producer_time, ingestion_time, raw_json,
               source_type NULLS FIRST, topic NULLS FIRST, "partition" NULLS FIRST, "offset" NULLS FIRST
    ) AS copy_rank
    FROM valid_rows
    WHERE ingestion_time < (SELECT now FROM clock)
  )
  WHERE copy_rank = 1
  GROUP BY 1, 2, 3
) b ON a.window_start = b.window_start AND a.symbol = b.symbol
WHERE a.symbol IS NULL OR b.symbol IS NULL
  OR a.trade_count <> b.trade_count OR a.total_volume <> b.total_volume
  OR a.max_event_delay_seconds IS DISTINCT FROM b.max_event_delay_seconds
  OR abs(a.avg_price - b.avg_price) > 1e-9 * greatest(abs(a.avg_price), abs(b.avg_price))
  OR abs(a.min_price - b.min_price) > 1e-9 * greatest(abs(a.min_price), abs(b.min_price))
  OR abs(a.max_price - b.max_price) > 1e-9 * greatest(abs(a.max_price), abs(b.max_price))
  OR abs(a.vwap - b.vwap) > 1e-9 * greatest(abs(a.vwap), abs(b.vwap))
  OR (a.avg_spread IS NULL) <> (b.avg_spread IS NULL)
  OR abs(a.avg_spread - b.avg_spread) > 1e-9 * greatest(abs(a.avg_spread), abs(b.avg_spread))
