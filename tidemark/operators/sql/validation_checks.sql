SELECT 'bronze_ticks_raw' AS table_name, true AS present, (SELECT count(*) FROM raw_rows) AS row_count, CAST(NULL AS BIGINT) AS distinct_keys
UNION ALL
SELECT 'silver_ticks_clean', true, (SELECT count(*) FROM clean_rows), (SELECT count(DISTINCT event_id) FROM clean_rows)
UNION ALL
SELECT 'gold_symbol_kpis', true, (SELECT count(*) FROM kpi_rows), (SELECT count(*) FROM (SELECT DISTINCT window_start, symbol FROM kpi_rows))
UNION ALL
SELECT 'gold_anomalies', true, (SELECT count(*) FROM anomaly_rows), (SELECT count(*) FROM (SELECT DISTINCT event_id, anomaly_type FROM anomaly_rows))
UNION ALL
SELECT 'gold_market_health', true, (SELECT count(*) FROM health_rows), (SELECT count(DISTINCT symbol) FROM health_rows)
