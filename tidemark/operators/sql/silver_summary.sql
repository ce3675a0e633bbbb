SELECT count(*) AS silver_rows, count(DISTINCT event_id) AS distinct_event_ids, min(event_time) AS earliest_event_time,
       max(event_time) AS latest_event_time, max(event_delay_seconds) AS max_event_delay_seconds
FROM clean_rows
