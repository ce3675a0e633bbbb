SELECT
  (SELECT count(*) FROM clean_rows) AS silver_rows,
  (SELECT count(*) FROM kpi_rows) AS kpi_rows,
  (SELECT count(*) FROM anomaly_rows) AS anomaly_rows,
  (SELECT count(*) FROM health_rows) AS market_health_rows
