SELECT
  json_extract_string(j, '$.event_id') AS event_id,
  json_extract_string(j, '$.symbol') AS symbol,
  json_extract_string(j, '$.event_time') AS event_time,
  json_extract_string(j, '$.price') AS price,
  json_extract_string(j, '$.volume') AS volume,
  json_extract_string(j, '$.bid') AS bid,
  json_extract_string(j, '$.ask') AS ask,
  json_extract_string(j, '$.exchange') AS exchange,
  json_extract_string(j, '$.sequence_number') AS sequence_number,
  json_extract_string(j, '$.producer_time') AS producer_time,
  json_extract_string(j, '$.anomaly_hint') AS anomaly_hint,
  ingestion_time, source_type, topic, "partition", "offset", raw_json
FROM (
  SELECT *, CASE WHEN json_valid(raw_json) AND json_type(CAST(raw_json AS JSON)) = 'OBJECT' THEN CAST(raw_json AS JSON) END AS j
  FROM raw_rows
)
