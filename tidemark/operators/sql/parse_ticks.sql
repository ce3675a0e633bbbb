SELECT event_id, symbol, event_time, price, volume, bid, ask, exchange, sequence_number, producer_time, anomaly_hint,
       ingestion_time, source_type, topic, "partition", "offset"
FROM tick_texts
