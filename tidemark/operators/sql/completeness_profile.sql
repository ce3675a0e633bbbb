SELECT count(*) AS parsed_rows_before_filter, count(event_id) AS non_null_event_id, count(symbol) AS non_null_symbol,
       count(event_time) AS non_null_event_time, count(price) AS non_null_price, count(volume) AS non_null_volume
FROM typed_rows
