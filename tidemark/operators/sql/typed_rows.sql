SELECT
  event_id,
  symbol,
  CASE WHEN regexp_full_match(event_time, '\d{4}-\d{2}-\d{2}[T ]\d{2}:\d{2}:\d{2}(\.\d{1,6})?(Z|[+-]\d{2}:?\d{2})?')
    THEN TRY_CAST(CASE WHEN regexp_matches(event_time, '(Z|[+-]\d{2}:?\d{2})$') THEN event_time ELSE event_time || 'Z' END AS TIMESTAMPTZ) AT TIME ZONE 'UTC'
  END AS event_time,
  CASE WHEN regexp_full_match(price, '[+-]?(\d+(\.\d*)?|\.\d+)([eE][+-]?\d+)?') OR regexp_full_match(price, '(?i)[+-]?(nan|inf|infinity)')
    THEN TRY_CAST(price AS DOUBLE) END AS price,
  CASE WHEN regexp_full_match(volume, '[+-]?\d+') THEN TRY_CAST(volume AS BIGINT) END AS volume,
  CASE WHEN regexp_full_match(bid, '[+-]?(\d+(\.\d*)?|\.\d+)([eE][+-]?\d+)?') AND isfinite(TRY_CAST(bid AS DOUBLE))
    THEN TRY_CAST(bid AS DOUBLE) END AS bid,
  CASE WHEN regexp_full_match(ask, '[+-]?(\d+(\.\d*)?|\.\d+)([eE][+-]?\d+)?') AND isfinite(TRY_CAST(ask AS DOUBLE))
    THEN TRY_CAST(ask AS DOUBLE) END AS ask,
  exchange,
  CASE WHEN regexp_full_match(sequence_number, '[+-]?\d+') THEN TRY_CAST(sequence_number AS BIGINT) END AS sequence_number,
  CASE WHEN regexp_full_match(producer_time, '\d{4}-\d{2}-\d{2}[T ]\d{2}:\d{2}:\d{2}(\.\d{1,6})?(Z|[+-]\d{2}:?\d{2})?')
    THEN TRY_CAST(CASE WHEN regexp_matches(producer_time, '(Z|[+-]\d{2}:?\d{2})$') THEN producer_time ELSE producer_time || 'Z' END AS TIMESTAMPTZ) AT TIME ZONE 'UTC'
  END AS producer_time,
  anomaly_hint,
  ingestion_time, source_type, topic, "partition", "offset", raw_json
FROM tick_texts
