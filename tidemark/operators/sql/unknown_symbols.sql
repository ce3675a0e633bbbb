SELECT s.symbol, s.events, s.first_seen, s.last_seen, i.symbol AS normalized_match
FROM (
  SELECT symbol, count(*) AS events, min(event_time) AS first_seen, max(event_time) AS last_seen
  FROM clean_rows GROUP BY symbol
) s
LEFT JOIN instruments i ON upper(regexp_replace(s.symbol, '^\s+|\s+$', '', 'g')) = i.symbol
WHERE s.symbol NOT IN (SELECT symbol FROM instruments)
