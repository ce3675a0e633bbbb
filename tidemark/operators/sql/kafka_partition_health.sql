SELECT topic, "partition", count(*) AS records, min("offset") AS min_offset, max("offset") AS max_offset,
  max("offset") - min("offset") + 1 - count(DISTINCT "offset") AS missing_offsets,
  count(*) - count(DISTINCT "offset") AS repeated_rows,
  count(*) FILTER (WHERE message_key IS NULL) AS null_keys,
  count(*) FILTER (WHERE raw_json IS NULL) AS null_payloads,
  max((epoch_us(ingestion_time) - epoch_us(source_timestamp)) / 1e6) AS max_lag_seconds
FROM raw_rows WHERE source_type = 'kafka' GROUP BY topic, "partition"
