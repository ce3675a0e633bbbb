SELECT trade_id, symbol, CAST(trade_time AS TIMESTAMPTZ) AT TIME ZONE 'UTC' AS trade_time, price, volume,
  CAST(emitted_at AS TIMESTAMPTZ) AT TIME ZONE 'UTC' AS emitted_at,
  row_number() OVER (PARTITION BY symbol ORDER BY emitted_at, trade_id) AS sequence_number
FROM trade_prints
