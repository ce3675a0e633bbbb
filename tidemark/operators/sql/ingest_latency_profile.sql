SELECT source_type, ingest_hour, count(*) AS ticks, avg(event_delay_seconds) AS avg_delay_seconds,
  min(CASE WHEN rnk >= ceil(0.5 * n) THEN event_delay_seconds END) AS p50_delay_seconds,
  min(CASE WHEN rnk >= ceil(0.99 * n) THEN event_delay_seconds END) AS p99_delay_seconds,
  max(event_delay_seconds) AS max_delay_seconds,
  count(*) FILTER (WHERE event_delay_seconds >= 60) AS late_ticks
FROM (
  SELECT *, row_number() OVER (PARTITION BY source_type, ingest_hour ORDER BY event_delay_seconds) AS rnk,
    count(*) OVER (PARTITION BY source_type, ingest_hour) AS n
  FROM (SELECT *, make_timestamp(CAST(floor(epoch_us(ingestion_time) / 3600000000) AS BIGINT) * 3600000000) AS ingest_hour FROM clean_rows)
)
GROUP BY source_type, ingest_hour
