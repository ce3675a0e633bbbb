SELECT * FROM typed_rows
WHERE event_id IS NOT NULL AND symbol IS NOT NULL AND event_time IS NOT NULL
  AND price IS NOT NULL AND isfinite(price) AND price > 0
  AND volume IS NOT NULL AND volume > 0
