SELECT CAST(event_time AS DATE) AS trade_date, exchange, count(*) AS ticks,
  avg(CASE WHEN class = 'missing' THEN 1.0 ELSE 0.0 END) AS missing_share,
  avg(CASE WHEN class = 'crossed' THEN 1.0 ELSE 0.0 END) AS crossed_share,
  avg(CASE WHEN class = 'locked' THEN 1.0 ELSE 0.0 END) AS locked_share,
  avg(CASE WHEN class = 'wide' THEN 1.0 ELSE 0.0 END) AS wide_share,
  avg(CASE WHEN class IS NOT NULL THEN 1.0 ELSE 0.0 END) AS bad_share
FROM (
  SELECT *, CASE WHEN bid IS NULL OR ask IS NULL THEN 'missing' WHEN spread < 0 THEN 'crossed'
    WHEN spread = 0 THEN 'locked' WHEN spread / price >= 0.02 THEN 'wide' END AS class
  FROM clean_rows
)
GROUP BY ALL
