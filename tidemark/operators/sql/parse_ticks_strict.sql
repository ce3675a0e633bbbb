SELECT
  json_extract_string(j, '$.event_id') AS event_id,
  json_extract_string(j, '$.symbol') AS symbol,
  json_extract_string(j, '$.event_time') AS event_time,
  CASE
    WHEN json_type(j, '$.price') IN ('DOUBLE', 'BIGINT', 'UBIGINT') THEN TRY_CAST(json_extract_string(j, '$.price') AS DOUBLE)
    WHEN json_type(j, '$.price') = 'VARCHAR' AND json_extract_string(j, '$.price') IN ('NaN', 'Infinity', '-Infinity')
      THEN CAST(json_extract_string(j, '$.price') AS DOUBLE)
  END AS price,
  CASE WHEN json_type(j, '$.volume') IN ('BIGINT', 'UBIGINT') THEN TRY_CAST(json_extract_string(j, '$.volume') AS BIGINT) END AS volume,
  CASE
    WHEN json_type(j, '$.bid') IN ('DOUBLE', 'BIGINT', 'UBIGINT') THEN TRY_CAST(json_extract_string(j, '$.bid') AS DOUBLE)
    WHEN json_type(j, '$.bid') = 'VARCHAR' AND json_extract_string(j, '$.bid') IN ('NaN', 'Infinity', '-Infinity')
      THEN CAST(json_extract_string(j, '$.bid') AS DOUBLE)
  END AS bid,
  CASE
    WHEN json_type(j, '$.ask') IN ('DOUBLE', 'BIGINT', 'UBIGINT') THEN TRY_CAST(json_extract_string(j, '$.ask') AS DOUBLE)
    WHEN json_type(j, '$.ask') = 'VARCHAR' AND json_extract_string(j, '$.ask') IN ('NaN', 'Infinity', '-Infinity')
      THEN CAST(json_extract_string(j, '$.ask') AS DOUBLE)
  END AS ask,
  json_extract_string(j, '$.exchange') AS exchange,
  CASE WHEN json_type(j, '$.sequence_number') IN ('BIGINT', 'UBIGINT') THEN TRY_CAST(json_extract_string(j, '$.sequence_number') AS BIGINT) END AS sequence_number,
  json_extract_string(j, '$.producer_time') AS producer_time,
  json_extract_string(j, '$.anomaly_hint') AS anomaly_hint,
  ingestion_time
FROM (
  SELECT ingestion_time,
    CASE WHEN json_valid(raw_json) AND json_type(CAST(raw_json AS JSON)) = 'OBJECT' THEN CAST(raw_json AS JSON) END AS j
  FROM raw_rows
)
