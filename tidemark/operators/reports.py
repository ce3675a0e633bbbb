"""Dashboard datasets and quick looks over the derived tables.

The orders below are total, so a dashboard shows the same rows in the same
order on every refresh. A sort with a limit plans as a top-k
(``TakeOrderedAndProject``): each task keeps its best n rows and only those
reach the final merge.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tidemark.functions.columns import total

from tidemark.operators.parse import preview_parsed_columns

FEED_COLUMNS = [
    "event_time",
    "symbol",
    "anomaly_type",
    "observed_value",
    "threshold",
    "severity",
    "anomaly_hint",
    "event_id",
]


def health_board(health: DataFrame) -> DataFrame:
    """Latest price and freshness per symbol, ordered by symbol."""
    return health.select(
        "symbol",
        "latest_event_time",
        "last_price",
        "total_events",
        "total_volume",
        "total_anomalies",
        "max_event_delay_seconds",
        "freshness_status",
    ).orderBy("symbol")


def kpi_trend(kpis: DataFrame) -> DataFrame:
    """All KPI columns but the stamp; newest window first, then symbol."""
    return kpis.drop("gold_processed_time").orderBy(F.col("window_start").desc(), F.col("symbol").asc())


def anomaly_feed(anomalies: DataFrame) -> DataFrame:
    """All anomalies, newest event first, then event id and type."""
    return anomalies.select(*FEED_COLUMNS).orderBy(
        F.col("event_time").desc(), F.col("event_id").asc(), F.col("anomaly_type").asc()
    )


def recent_anomalies(anomalies: DataFrame, n: int = 25) -> DataFrame:
    """The first n rows of ``anomaly_feed``."""
    return anomaly_feed(anomalies).limit(n)


def anomaly_counts(anomalies: DataFrame) -> DataFrame:
    """Anomaly rows per type and severity, largest first."""
    return (
        anomalies.groupBy("anomaly_type", "severity")
        .agg(F.count(F.lit(1)).alias("anomaly_count"))
        .orderBy(F.col("anomaly_count").desc(), F.col("anomaly_type").asc())
    )


def symbol_activity(silver: DataFrame) -> DataFrame:
    """Per symbol: tick count, price range and volume, busiest first."""
    return (
        silver.groupBy("symbol")
        .agg(
            F.count(F.lit(1)).alias("events"),
            F.min("price").alias("min_price"),
            F.max("price").alias("max_price"),
            total("volume").alias("total_volume"),
        )
        .orderBy(F.col("events").desc(), F.col("symbol").asc())
    )


def preview_typed(typed: DataFrame, n: int = 20) -> DataFrame:
    """Any n typed rows before filtering; which rows is left open."""
    return typed.select("event_id", "symbol", "event_time", "price", "volume", "bid", "ask", "anomaly_hint").limit(n)


def preview_parsed(strict: DataFrame, n: int = 20) -> DataFrame:
    """Any n strictly parsed rows with the microsecond-pattern event time."""
    return preview_parsed_columns(strict).limit(n)
