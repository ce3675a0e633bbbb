-- with raw_rows = pipeline_raw_source
-- with clock = pipeline_clock_source
SELECT * FROM health_rows
