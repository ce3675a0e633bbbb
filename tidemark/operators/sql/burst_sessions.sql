SELECT symbol, min(event_time) AS session_start, max(event_time) + INTERVAL 2 MINUTE AS session_end,
  count(*) AS trade_count, CAST(sum(volume) AS BIGINT) AS total_volume
FROM (
  SELECT *, sum(CASE WHEN prev IS NULL OR epoch_us(event_time) - epoch_us(prev) >= 120000000 THEN 1 ELSE 0 END)
    OVER (PARTITION BY symbol ORDER BY event_time, event_id ROWS UNBOUNDED PRECEDING) AS session_no
  FROM (SELECT *, lag(event_time) OVER (PARTITION BY symbol ORDER BY event_time, event_id) AS prev FROM clean_rows)
)
GROUP BY symbol, session_no
