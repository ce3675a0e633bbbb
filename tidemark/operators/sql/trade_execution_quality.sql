SELECT t.trade_id, t.symbol, t.trade_time, t.price, q.tick.bid AS bid, q.tick.ask AS ask, q.tick.mid_price AS mid_price,
  (epoch_us(t.trade_time) - q.at) / 1e6 AS quote_age_seconds,
  CASE WHEN isfinite(t.price) THEN (t.price - q.tick.mid_price) / q.tick.mid_price END AS slippage,
  CASE WHEN q.at IS NULL THEN 'no_quote' WHEN t.price IS NULL OR NOT isfinite(t.price) THEN NULL
    WHEN t.price > q.tick.ask THEN 'above_ask' WHEN t.price < q.tick.bid THEN 'below_bid' ELSE 'inside' END AS position
FROM (SELECT *, epoch_us(trade_time) AS at FROM trade_prints) t
ASOF LEFT JOIN (
  SELECT symbol, epoch_us(event_time) AS at,
    max({'seq': coalesce(sequence_number, -1), 'id': event_id, 'bid': bid, 'ask': ask, 'mid_price': mid_price}) AS tick
  FROM clean_rows WHERE bid > 0 AND bid <= ask GROUP BY ALL
) q ON t.symbol = q.symbol AND t.at >= q.at
