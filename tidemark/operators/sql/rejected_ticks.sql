SELECT raw_json, ingestion_time, source_type, topic, "partition", "offset",
  CASE
    WHEN raw_json IS NULL OR NOT json_valid(raw_json) OR json_type(CAST(raw_json AS JSON)) <> 'OBJECT' THEN 'malformed'
    WHEN event_id IS NULL THEN 'missing_event_id'
    WHEN symbol IS NULL THEN 'missing_symbol'
    WHEN event_time IS NULL THEN 'bad_event_time'
    WHEN price IS NULL OR NOT isfinite(price) OR NOT price > 0 THEN 'bad_price'
    ELSE 'bad_volume'
  END AS reason
FROM typed_rows
WHERE NOT (event_id IS NOT NULL AND symbol IS NOT NULL AND event_time IS NOT NULL
  AND price IS NOT NULL AND isfinite(price) AND price > 0 AND volume IS NOT NULL AND volume > 0)
  OR event_id IS NULL OR symbol IS NULL OR event_time IS NULL OR price IS NULL OR volume IS NULL
