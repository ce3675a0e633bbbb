-- with raw_rows = landed_raw_source
-- with clock = increment_clock_source
SELECT k.window_start, k.window_end, k.symbol, k.trade_count, k.total_volume, k.avg_price, k.min_price, k.max_price,
  k.vwap, k.avg_spread, k.max_event_delay_seconds,
  CASE WHEN t.symbol IS NULL THEN (SELECT now FROM clock) - INTERVAL 1 HOUR ELSE (SELECT now FROM clock) END AS gold_processed_time
FROM kpi_rows k
LEFT JOIN (
  SELECT DISTINCT make_timestamp(CAST(floor(epoch_us(event_time) / 60000000) AS BIGINT) * 60000000) AS window_start, symbol
  FROM (
    SELECT event_time, symbol FROM clean_rows WHERE ingestion_time = (SELECT now FROM clock)
    UNION ALL
    SELECT event_time, symbol FROM (
      SELECT *, row_number() OVER (
        PARTITION BY event_id
        ORDER BY producer_time IS NULL, producer_time, ingestion_time, raw_json,
                 source_type NULLS FIRST, topic NULLS FIRST, "partition" NULLS FIRST, "offset" NULLS FIRST
      ) AS copy_rank
      FROM valid_rows
      WHERE ingestion_time < (SELECT now FROM clock)
    )
    WHERE copy_rank = 1
      AND event_id IN (SELECT event_id FROM clean_rows WHERE ingestion_time = (SELECT now FROM clock))
  )
) t ON k.window_start = t.window_start AND k.symbol = t.symbol
