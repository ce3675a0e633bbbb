SELECT trade_date, symbol, count(*) AS bars, count(ret) AS returns,
  coalesce(sum(ret * ret), 0.0) AS realized_variance, stddev_samp(ret) AS volatility
FROM (
  SELECT *, ln(close / lag(close) OVER (PARTITION BY symbol, trade_date ORDER BY window_start)) AS ret
  FROM (SELECT *, CAST(window_start AS DATE) AS trade_date FROM bar_rows)
)
GROUP BY trade_date, symbol
