SELECT count(*) AS bronze_rows_checked, count(event_id) AS parsed_event_ids, count(symbol) AS parsed_symbols,
  count(event_time) AS parsed_event_time_strings,
  count(*) FILTER (WHERE regexp_full_match(event_time, '\d{4}-\d{2}-\d{2}T\d{2}:\d{2}:\d{2}\.\d{6}Z')
                     AND TRY_CAST(event_time AS TIMESTAMPTZ) IS NOT NULL) AS parsed_event_timestamps,
  count(*) FILTER (WHERE json_type(j, '$.price') IN ('DOUBLE', 'UBIGINT', 'BIGINT')
                     OR (json_type(j, '$.price') = 'VARCHAR' AND json_extract_string(j, '$.price') IN ('NaN', 'Infinity', '-Infinity'))) AS parsed_prices,
  count(*) FILTER (WHERE json_type(j, '$.volume') IN ('UBIGINT', 'BIGINT') AND TRY_CAST(json_extract_string(j, '$.volume') AS BIGINT) IS NOT NULL) AS parsed_volumes
FROM (
  SELECT json_extract_string(j, '$.event_time') AS event_time, json_extract_string(j, '$.event_id') AS event_id,
    json_extract_string(j, '$.symbol') AS symbol, j
  FROM (SELECT CASE WHEN json_valid(raw_json) AND json_type(CAST(raw_json AS JSON)) = 'OBJECT' THEN CAST(raw_json AS JSON) END AS j FROM raw_rows)
)
