SELECT
  file_path AS topic, CAST(NULL AS INTEGER) AS "partition", line_number AS "offset",
  CAST(file_modified AS TIMESTAMPTZ) AT TIME ZONE 'UTC' AS source_timestamp,
  CAST(NULL AS VARCHAR) AS message_key, line AS raw_json,
  CAST(file_modified AS TIMESTAMPTZ) AT TIME ZONE 'UTC' AS ingestion_time,
  'files' AS source_type
FROM tick_lines
