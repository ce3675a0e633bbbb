SELECT trade_date, CAST(rnk AS INTEGER) AS rank, symbol, notional, trades
FROM (
  SELECT *, row_number() OVER (PARTITION BY trade_date ORDER BY notional DESC, symbol) AS rnk
  FROM (
    SELECT CAST(event_time AS DATE) AS trade_date, symbol,
      CAST(sum(CAST(price AS DECIMAL(20, 8)) * CAST(volume AS DECIMAL(17, 0))) AS DOUBLE) AS notional, count(*) AS trades
    FROM clean_rows GROUP BY 1, 2
  )
)
WHERE rnk <= 10
