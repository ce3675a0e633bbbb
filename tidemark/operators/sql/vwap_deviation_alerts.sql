SELECT event_id, symbol, event_time, price, trailing_vwap, price / trailing_vwap - 1 AS deviation, anomaly_hint
FROM (
  SELECT *, sum(price * CAST(volume AS DOUBLE)) OVER earlier / sum(CAST(volume AS DOUBLE)) OVER earlier AS trailing_vwap
  FROM (SELECT *, epoch_us(event_time) AS micros FROM clean_rows)
  WINDOW earlier AS (PARTITION BY symbol ORDER BY micros RANGE BETWEEN 300000000 PRECEDING AND 1 PRECEDING)
)
WHERE abs(price / trailing_vwap - 1) >= 0.05
