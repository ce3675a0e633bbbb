SELECT event_id,
  max(CASE WHEN copy_rank = 1 THEN symbol END) AS symbol,
  count(*) AS copies,
  count(DISTINCT raw_json) AS distinct_payloads,
  max(CASE WHEN copy_rank = 1 THEN producer_time END) AS kept_producer_time,
  max(CASE WHEN copy_rank = 1 THEN anomaly_hint END) AS kept_anomaly_hint,
  min(ingestion_time) AS first_ingestion_time,
  max(ingestion_time) AS last_ingestion_time
FROM (
  SELECT *, row_number() OVER (
    PARTITION BY event_id
    ORDER BY producer_time IS NULL, producer_time, ingestion_time, raw_json,
             source_type NULLS FIRST, topic NULLS FIRST, "partition" NULLS FIRST, "offset" NULLS FIRST
  ) AS copy_rank
  FROM valid_rows
)
GROUP BY event_id
HAVING count(*) >= 2
