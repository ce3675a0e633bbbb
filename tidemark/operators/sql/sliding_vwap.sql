SELECT make_timestamp(s * 60000000) AS window_start, make_timestamp(s * 60000000 + 300000000) AS window_end, symbol,
  count(*) AS trade_count, CAST(sum(volume) AS BIGINT) AS total_volume,
  least(greatest(CAST(sum(CAST(price AS DECIMAL(20, 8)) * CAST(volume AS DECIMAL(17, 0))) AS DOUBLE) / sum(volume), min(price)), max(price)) AS vwap
FROM (
  SELECT c.*, m - k AS s
  FROM (SELECT *, CAST(floor(epoch_us(event_time) / 60000000) AS BIGINT) AS m FROM clean_rows) c,
       range(0, 5) AS r(k)
)
GROUP BY s, symbol
