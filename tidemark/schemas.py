"""Table names, column orders and schemas of the tick pipeline.

Raw (bronze) rows keep the message text exactly as received, the clean
(silver) table holds one typed row per event id, and three dashboard (gold)
tables are derived from it.
"""

from __future__ import annotations

from pyspark.sql import types as T

# The eleven keys of a tick message, in the producer's order.
TICK_FIELDS = [
    "event_id",
    "symbol",
    "event_time",
    "price",
    "volume",
    "bid",
    "ask",
    "exchange",
    "sequence_number",
    "producer_time",
    "anomaly_hint",
]

# Every key read as text: quoted and bare numbers both survive.
TEXT_TICK_SCHEMA = T.StructType([T.StructField(name, T.StringType()) for name in TICK_FIELDS])

# Native JSON types, for the strict diagnostic parse.
STRICT_TICK_SCHEMA = T.StructType(
    [
        T.StructField("event_id", T.StringType()),
        T.StructField("symbol", T.StringType()),
        T.StructField("event_time", T.StringType()),
        T.StructField("price", T.DoubleType()),
        T.StructField("volume", T.LongType()),
        T.StructField("bid", T.DoubleType()),
        T.StructField("ask", T.DoubleType()),
        T.StructField("exchange", T.StringType()),
        T.StructField("sequence_number", T.LongType()),
        T.StructField("producer_time", T.StringType()),
        T.StructField("anomaly_hint", T.StringType()),
    ]
)

RAW_SCHEMA = T.StructType(
    [
        T.StructField("topic", T.StringType()),
        T.StructField("partition", T.IntegerType()),
        T.StructField("offset", T.LongType()),
        T.StructField("source_timestamp", T.TimestampType()),
        T.StructField("message_key", T.StringType()),
        T.StructField("raw_json", T.StringType()),
        T.StructField("ingestion_time", T.TimestampType()),
        T.StructField("source_type", T.StringType()),
    ]
)
RAW_COLUMNS = RAW_SCHEMA.fieldNames()

# Broker record shape, as a Kafka source yields it.
KAFKA_RECORD_SCHEMA = T.StructType(
    [
        T.StructField("key", T.BinaryType()),
        T.StructField("value", T.BinaryType()),
        T.StructField("topic", T.StringType()),
        T.StructField("partition", T.IntegerType()),
        T.StructField("offset", T.LongType()),
        T.StructField("timestamp", T.TimestampType()),
    ]
)

PROVENANCE = ["ingestion_time", "source_type", "topic", "partition", "offset"]

TYPED_COLUMNS = TICK_FIELDS + PROVENANCE

SILVER_COLUMNS = TYPED_COLUMNS + [
    "spread",
    "mid_price",
    "notional_value",
    "event_delay_seconds",
    "silver_processed_time",
]

KPI_COLUMNS = [
    "window_start",
    "window_end",
    "symbol",
    "trade_count",
    "total_volume",
    "avg_price",
    "min_price",
    "max_price",
    "vwap",
    "avg_spread",
    "max_event_delay_seconds",
    "gold_processed_time",
]

ALERT_COLUMNS = [
    "event_id",
    "symbol",
    "event_time",
    "anomaly_type",
    "observed_value",
    "threshold",
    "severity",
    "anomaly_hint",
]
ANOMALY_COLUMNS = ALERT_COLUMNS + ["gold_processed_time"]

HEALTH_COLUMNS = [
    "symbol",
    "latest_event_time",
    "last_price",
    "total_events",
    "total_volume",
    "max_event_delay_seconds",
    "total_anomalies",
    "health_checked_time",
    "freshness_status",
]

# Catalog names of the five pipeline tables.
RAW_TABLE = "bronze_ticks_raw"
CLEAN_TABLE = "silver_ticks_clean"
KPI_TABLE = "gold_symbol_kpis"
ANOMALY_TABLE = "gold_anomalies"
HEALTH_TABLE = "gold_market_health"
PIPELINE_TABLES = [RAW_TABLE, CLEAN_TABLE, KPI_TABLE, ANOMALY_TABLE, HEALTH_TABLE]

# Default alert thresholds and windows.
VOLUME_SPIKE_THRESHOLD = 10000.0
SPREAD_RATIO_THRESHOLD = 0.02
DELAY_THRESHOLD_SECONDS = 60.0
KPI_WIDTH = "1 minute"
STALE_AFTER = "5 minutes"
DEFAULT_TOPIC = "tick_feed"
