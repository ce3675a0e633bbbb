SELECT
  l.symbol, l.latest_event_time, l.last_price, l.total_events, l.total_volume, l.max_event_delay_seconds,
  coalesce(a.total_anomalies, 0) AS total_anomalies,
  (SELECT now FROM clock) AS health_checked_time,
  CASE WHEN l.latest_event_time < (SELECT now FROM clock) - INTERVAL 5 MINUTE THEN 'STALE' ELSE 'FRESH' END AS freshness_status
FROM (
  SELECT symbol,
    max(event_time) AS latest_event_time,
    max(CASE WHEN last_rank = 1 THEN price END) AS last_price,
    count(*) AS total_events,
    CAST(sum(volume) AS BIGINT) AS total_volume,
    max(event_delay_seconds) AS max_event_delay_seconds
  FROM (
    SELECT *, row_number() OVER (
      PARTITION BY symbol ORDER BY event_time DESC, coalesce(sequence_number, -1) DESC, event_id DESC
    ) AS last_rank
    FROM clean_rows
  )
  GROUP BY symbol
) l
LEFT JOIN (SELECT symbol, count(*) AS total_anomalies FROM anomaly_rows GROUP BY symbol) a USING (symbol)
