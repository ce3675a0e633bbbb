SELECT t.source_type, t.raw_rows, t.rejected_rows, t.raw_rows - t.rejected_rows AS valid_rows,
  t.raw_rows - t.rejected_rows - coalesce(k.kept_rows, 0) AS duplicates_dropped,
  coalesce(k.kept_rows, 0) AS kept_rows
FROM (
  SELECT source_type, count(*) AS raw_rows,
    count(*) FILTER (WHERE NOT coalesce(event_id IS NOT NULL AND symbol IS NOT NULL AND event_time IS NOT NULL
      AND price IS NOT NULL AND isfinite(price) AND price > 0 AND volume IS NOT NULL AND volume > 0, false)) AS rejected_rows
  FROM typed_rows GROUP BY source_type
) t
LEFT JOIN (SELECT source_type, count(*) AS kept_rows FROM clean_rows GROUP BY source_type) k USING (source_type)
