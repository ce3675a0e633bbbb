SELECT trade_date, exchange, trades, volume, CAST(notional AS DOUBLE) AS notional,
  CAST(CAST(notional AS DOUBLE) / CAST(sum(notional) OVER (PARTITION BY trade_date) AS DOUBLE) AS DOUBLE) AS notional_share
FROM (
  SELECT CAST(event_time AS DATE) AS trade_date, exchange, count(*) AS trades, CAST(sum(volume) AS BIGINT) AS volume,
    sum(CAST(price AS DECIMAL(20, 8)) * CAST(volume AS DECIMAL(17, 0))) AS notional
  FROM clean_rows GROUP BY 1, 2
)
