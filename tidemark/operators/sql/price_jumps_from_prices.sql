SELECT event_id, symbol, event_time, price, previous_price, abs(price / previous_price - 1) AS change_ratio
FROM (
  SELECT *, lag(price) OVER (PARTITION BY symbol ORDER BY event_time, coalesce(sequence_number, -1), event_id) AS previous_price
  FROM clean_rows
)
WHERE previous_price IS NOT NULL AND abs(price / previous_price - 1) >= 0.05
