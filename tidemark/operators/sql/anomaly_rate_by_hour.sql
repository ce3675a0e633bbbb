SELECT hour_start, symbol, count(*) AS ticks, CAST(coalesce(sum(n), 0) AS BIGINT) AS anomaly_rows,
  count(n) AS anomalous_ticks, count(n) / count(*) AS anomaly_rate
FROM (
  SELECT make_timestamp(CAST(floor(epoch_us(c.event_time) / 3600000000) AS BIGINT) * 3600000000) AS hour_start, c.symbol, a.n
  FROM clean_rows c LEFT JOIN (SELECT event_id, count(*) AS n FROM anomaly_rows GROUP BY event_id) a USING (event_id)
)
GROUP BY hour_start, symbol
