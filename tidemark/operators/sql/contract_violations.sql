SELECT
  count(*) AS rows_checked,
  count(*) FILTER (WHERE missing) AS missing_field_rows,
  count(*) FILTER (WHERE bad_price) AS bad_price_rows,
  count(*) FILTER (WHERE bad_volume) AS bad_volume_rows,
  count(*) FILTER (WHERE crossed) AS crossed_quote_rows,
  count(*) FILTER (WHERE missing OR bad_price OR bad_volume OR crossed) AS violating_rows
FROM (
  SELECT
    (event_id IS NULL OR symbol IS NULL OR event_time IS NULL OR price IS NULL OR volume IS NULL OR bid IS NULL
      OR ask IS NULL OR exchange IS NULL OR sequence_number IS NULL OR producer_time IS NULL) AS missing,
    coalesce(price IS NOT NULL AND (NOT isfinite(price) OR NOT price > 0), false) AS bad_price,
    coalesce(volume IS NOT NULL AND NOT volume > 0, false) AS bad_volume,
    coalesce(bid IS NOT NULL AND ask IS NOT NULL AND bid >= ask, false) AS crossed
  FROM typed_rows
)
