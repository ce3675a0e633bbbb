SELECT CAST(max(ingestion_time) AS TIMESTAMPTZ) AT TIME ZONE 'UTC' + INTERVAL 1 HOUR AS now FROM bronze_ticks
