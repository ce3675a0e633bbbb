SELECT count(*) AS bronze_rows, max(ingestion_time) AS latest_ingestion_time FROM raw_rows
