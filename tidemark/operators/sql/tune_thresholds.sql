SELECT rule, labelled, suggested_threshold, alerts, hits, 2.0 * hits / (alerts + labelled) AS f1, current_threshold,
  2.0 * current_hits / nullif(current_alerts + labelled, 0) AS current_f1
FROM (
  SELECT r.rule, r.current_threshold,
    (SELECT count(*) FROM clean_rows WHERE anomaly_hint = r.rule) AS labelled,
    b.suggested_threshold, b.alerts, b.hits,
    (SELECT count(*) FROM clean_rows WHERE CASE r.rule WHEN 'volume_spike' THEN CAST(volume AS DOUBLE)
      WHEN 'wide_spread' THEN spread / price ELSE CAST(event_delay_seconds AS DOUBLE) END >= r.current_threshold) AS current_alerts,
    (SELECT count(*) FROM clean_rows WHERE anomaly_hint = r.rule AND CASE r.rule WHEN 'volume_spike' THEN CAST(volume AS DOUBLE)
      WHEN 'wide_spread' THEN spread / price ELSE CAST(event_delay_seconds AS DOUBLE) END >= r.current_threshold) AS current_hits
  FROM (VALUES ('volume_spike', 10000.0::DOUBLE), ('wide_spread', 0.02::DOUBLE), ('delayed_event', 60.0::DOUBLE)) r(rule, current_threshold)
  LEFT JOIN (
    SELECT DISTINCT ON (rule) rule, value AS suggested_threshold, alerts, hits
    FROM (
      SELECT DISTINCT rule, value, count(*) OVER higher AS alerts, CAST(sum(hit) OVER higher AS BIGINT) AS hits,
        CAST(sum(hit) OVER (PARTITION BY rule) AS BIGINT) AS valued, labelled
      FROM (
        SELECT *, sum(hit) OVER (PARTITION BY rule) AS labelled
        FROM (
          SELECT 'volume_spike' AS rule, CAST(volume AS DOUBLE) AS value, CAST(coalesce(anomaly_hint = 'volume_spike', false) AS INT) AS hit FROM clean_rows
          UNION ALL SELECT 'wide_spread', spread / price, CAST(coalesce(anomaly_hint = 'wide_spread', false) AS INT) FROM clean_rows
          UNION ALL SELECT 'delayed_event', CAST(event_delay_seconds AS DOUBLE), CAST(coalesce(anomaly_hint = 'delayed_event', false) AS INT) FROM clean_rows
        )
      )
      WHERE value IS NOT NULL
      WINDOW higher AS (PARTITION BY rule ORDER BY value DESC RANGE UNBOUNDED PRECEDING)
    )
    WHERE valued > 0
    ORDER BY rule, 2.0 * hits / (alerts + labelled) DESC, value DESC
  ) b ON b.rule = r.rule
)
