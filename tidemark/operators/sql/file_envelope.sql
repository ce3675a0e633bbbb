SELECT
  CAST(NULL AS VARCHAR) AS topic, CAST(NULL AS INTEGER) AS "partition", CAST(NULL AS BIGINT) AS "offset",
  CAST(file_modified AS TIMESTAMPTZ) AT TIME ZONE 'UTC' AS source_timestamp,
  CASE WHEN json_valid(line) AND json_type(CAST(line AS JSON)) = 'OBJECT' THEN json_extract_string(CAST(line AS JSON), '$.symbol') END AS message_key,
  line AS raw_json,
  (SELECT now FROM clock) AS ingestion_time,
  'files' AS source_type
FROM tick_lines
WHERE NOT regexp_full_match(line, '\s*')
