SELECT event_id, symbol, event_time, bid, ask, spread, CASE WHEN spread < 0 THEN 'crossed' ELSE 'locked' END AS quote_state
FROM clean_rows WHERE bid IS NOT NULL AND ask IS NOT NULL AND spread <= 0
