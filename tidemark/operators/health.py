"""Per-symbol feed health and instrument coverage."""

from __future__ import annotations

from datetime import datetime, timedelta

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tidemark.functions.columns import clock, tick_order_key, total
from tidemark.schemas import HEALTH_COLUMNS

DEFAULT_MAX_AGE = timedelta(minutes=5)


def latest_by_symbol(silver: DataFrame) -> DataFrame:
    """Per symbol: latest event time, the price of the last tick by (event
    time, sequence number with NULL as -1, event id), tick count, volume and
    the largest delay."""
    return silver.groupBy("symbol").agg(
        F.max("event_time").alias("latest_event_time"),
        F.max_by("price", tick_order_key()).alias("last_price"),
        F.count(F.lit(1)).alias("total_events"),
        total("volume").alias("total_volume"),
        F.max("event_delay_seconds").alias("max_event_delay_seconds"),
    )


def anomalies_by_symbol(anomalies: DataFrame) -> DataFrame:
    """Anomaly rows per symbol; a tick meeting several rules counts once per rule."""
    return anomalies.groupBy("symbol").agg(F.count(F.lit(1)).alias("total_anomalies"))


def with_anomaly_totals(latest: DataFrame, counts: DataFrame) -> DataFrame:
    """Left join on symbol; a symbol without anomalies gets 0. Both sides hold
    one row per symbol, and Spark broadcasts the smaller one only when its
    measured size is under the broadcast threshold."""
    joined = latest.join(counts, on="symbol", how="left")
    return joined.withColumn("total_anomalies", F.coalesce(F.col("total_anomalies"), F.lit(0).cast("bigint")))


def staleness(latest: Column, now: Column, max_age: timedelta, stale: str = "STALE") -> Column:
    """``stale`` when the latest event is strictly older than now - max_age."""
    return F.when(latest < now - F.lit(max_age), F.lit(stale))


def with_freshness(
    df: DataFrame, now: datetime | Column | None = None, max_age: timedelta = DEFAULT_MAX_AGE
) -> DataFrame:
    status = staleness(F.col("latest_event_time"), clock(now), max_age).otherwise(F.lit("FRESH"))
    return df.withColumn("freshness_status", status)


def market_health(
    silver: DataFrame,
    anomalies: DataFrame,
    now: datetime | Column | None = None,
    max_age: timedelta = DEFAULT_MAX_AGE,
) -> DataFrame:
    """The health table: one row per symbol of the clean table."""
    health = with_anomaly_totals(latest_by_symbol(silver), anomalies_by_symbol(anomalies))
    health = health.withColumn("health_checked_time", clock(now))
    return with_freshness(health, now, max_age).select(*HEALTH_COLUMNS)


def universe_freshness(
    instruments: DataFrame,
    silver: DataFrame,
    now: datetime | Column | None = None,
    max_age: timedelta = DEFAULT_MAX_AGE,
) -> DataFrame:
    """Freshness of every listed instrument, 'NO_DATA' for those without ticks.

    Ticks are reduced to one row per symbol before the join, so the join's
    sides are bounded by the symbol universe, not by the tick count."""
    per_symbol = silver.groupBy("symbol").agg(
        F.max("event_time").alias("latest_event_time"),
        F.count(F.lit(1)).alias("total_events"),
    )
    joined = instruments.select("symbol", "asset_class", "active").join(per_symbol, "symbol", "left")
    status = (
        F.when(F.col("latest_event_time").isNull(), F.lit("NO_DATA"))
        .when(F.col("latest_event_time") < clock(now) - F.lit(max_age), F.lit("STALE"))
        .otherwise(F.lit("FRESH"))
    )
    return joined.select(
        "symbol",
        "asset_class",
        "active",
        "latest_event_time",
        F.coalesce(F.col("total_events"), F.lit(0).cast("bigint")).alias("total_events"),
        status.alias("status"),
    )


def normalized_symbol(c: Column) -> Column:
    """Symbol with surrounding white space removed, upper-cased."""
    return F.upper(F.regexp_replace(c, r"^\s+|\s+$", ""))


def unknown_symbols(silver: DataFrame, instruments: DataFrame) -> DataFrame:
    """Clean-feed symbols that match no listed instrument exactly, with the
    listed symbol they equal after trimming and upper-casing, if any."""
    per_symbol = silver.groupBy("symbol").agg(
        F.count(F.lit(1)).alias("events"),
        F.min("event_time").alias("first_seen"),
        F.max("event_time").alias("last_seen"),
    )
    listed = instruments.select("symbol")
    unknown = per_symbol.join(listed, "symbol", "left_anti")
    matches = listed.select(F.col("symbol").alias("normalized_match"))
    return unknown.join(
        matches, normalized_symbol(F.col("symbol")) == F.col("normalized_match"), "left"
    ).select("symbol", "events", "first_seen", "last_seen", "normalized_match")
