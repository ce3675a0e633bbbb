SELECT c.anomaly_hint, coalesce(a.anomaly_type, 'none') AS detected_type, count(*) AS ticks
FROM clean_rows c LEFT JOIN anomaly_rows a USING (event_id)
GROUP BY 1, 2
