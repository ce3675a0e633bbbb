SELECT CAST(max(ingestion_time) AS TIMESTAMPTZ) AT TIME ZONE 'UTC' AS now FROM bronze_ticks
