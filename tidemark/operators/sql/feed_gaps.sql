SELECT symbol, prev AS gap_start, event_time AS gap_end, (epoch_us(event_time) - epoch_us(prev)) / 1e6 AS gap_seconds
FROM (
  SELECT symbol, event_time, lag(event_time) OVER (PARTITION BY symbol ORDER BY event_time) AS prev
  FROM (SELECT DISTINCT symbol, event_time FROM clean_rows)
)
WHERE prev IS NOT NULL AND epoch_us(event_time) - epoch_us(prev) > 300000000
