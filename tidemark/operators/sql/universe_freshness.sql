SELECT i.symbol, i.asset_class, i.active, s.latest_event_time, coalesce(s.total_events, 0) AS total_events,
  CASE WHEN s.latest_event_time IS NULL THEN 'NO_DATA'
       WHEN s.latest_event_time < (SELECT now FROM clock) - INTERVAL 5 MINUTE THEN 'STALE' ELSE 'FRESH' END AS status
FROM instruments i
LEFT JOIN (SELECT symbol, max(event_time) AS latest_event_time, count(*) AS total_events FROM clean_rows GROUP BY symbol) s USING (symbol)
