SELECT topic, "partition", "offset", source_timestamp, message_key, raw_json, ingestion_time, source_type
FROM (
  SELECT
    CAST(topic AS VARCHAR) AS topic, "partition", "offset",
    CAST(source_timestamp AS TIMESTAMPTZ) AT TIME ZONE 'UTC' AS source_timestamp,
    message_key, raw_json,
    CAST(ingestion_time AS TIMESTAMPTZ) AT TIME ZONE 'UTC' AS ingestion_time,
    source_type
  FROM bronze_ticks
  UNION ALL
  SELECT CAST(NULL AS VARCHAR), CAST(NULL AS INTEGER), CAST(NULL AS BIGINT),
    CAST(file_modified AS TIMESTAMPTZ) AT TIME ZONE 'UTC', NULL, line,
    (SELECT now FROM clock), 'files'
  FROM tick_lines
  WHERE NOT regexp_full_match(line, '\s*')
)
