SELECT
  topic, "partition", "offset",
  CAST(source_timestamp AS TIMESTAMPTZ) AT TIME ZONE 'UTC' AS source_timestamp,
  message_key, raw_json,
  CAST(ingestion_time AS TIMESTAMPTZ) AT TIME ZONE 'UTC' AS ingestion_time,
  source_type
FROM bronze_ticks
