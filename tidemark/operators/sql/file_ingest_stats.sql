-- with raw_rows = line_rows_source
SELECT
  topic AS file_path,
  max(ingestion_time) AS file_modified,
  count(*) AS lines,
  count(*) FILTER (WHERE blank) AS blank_lines,
  count(*) FILTER (WHERE NOT blank AND NOT valid AND NOT is_object) AS malformed_lines,
  count(*) FILTER (WHERE valid) AS valid_ticks,
  count(*) FILTER (WHERE NOT blank AND NOT valid) AS rejected_lines,
  min(CASE WHEN valid THEN event_time END) AS first_event_time,
  max(CASE WHEN valid THEN event_time END) AS last_event_time
FROM (
  SELECT topic, ingestion_time, event_time,
    regexp_full_match(raw_json, '\s*') AS blank,
    CASE WHEN json_valid(raw_json) THEN json_type(CAST(raw_json AS JSON)) = 'OBJECT' ELSE false END AS is_object,
    coalesce(event_id IS NOT NULL AND symbol IS NOT NULL AND event_time IS NOT NULL AND price IS NOT NULL
      AND isfinite(price) AND price > 0 AND volume IS NOT NULL AND volume > 0, false) AS valid
  FROM typed_rows
)
GROUP BY topic
