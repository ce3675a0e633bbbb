SELECT greatest(
  (SELECT CAST(max(ingestion_time) AS TIMESTAMPTZ) AT TIME ZONE 'UTC' FROM bronze_ticks),
  (SELECT CAST(max(file_modified) AS TIMESTAMPTZ) AT TIME ZONE 'UTC' FROM tick_lines),
  (SELECT CAST(max("timestamp") AS TIMESTAMPTZ) AT TIME ZONE 'UTC' FROM tick_records)
) AS now
