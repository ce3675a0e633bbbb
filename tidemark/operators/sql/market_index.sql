SELECT minute_start, CAST(sum(ticks) AS BIGINT) AS ticks, count(*) AS members, 100 * avg(level) AS index_level
FROM (
  SELECT m.minute_start, l.symbol, arg_max(l.level, l.minute_start) AS level,
    sum(CASE WHEN l.minute_start = m.minute_start THEN l.ticks ELSE 0 END) AS ticks
  FROM (SELECT DISTINCT date_trunc('minute', event_time) AS minute_start FROM clean_rows SEMI JOIN (
    SELECT symbol FROM instruments WHERE active AND isfinite(base_price) AND base_price > 0) USING (symbol)) m
  JOIN (
    SELECT symbol, date_trunc('minute', event_time) AS minute_start, count(*) AS ticks,
      arg_max(price / base_price, {'at': event_time, 'seq': coalesce(sequence_number, -1), 'id': event_id}) AS level
    FROM clean_rows JOIN instruments USING (symbol)
    WHERE active AND isfinite(base_price) AND base_price > 0
    GROUP BY ALL
  ) l ON l.minute_start <= m.minute_start
  GROUP BY ALL
)
GROUP BY ALL
