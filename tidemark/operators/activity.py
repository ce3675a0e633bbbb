"""Market activity: venue shares, daily leaders, sequence holes, feed silences
and activity sessions.

The per-symbol ordered scans (gaps, sessions) go through
``tidemark.functions.ordered`` so a busy symbol is split into time or sequence
buckets instead of one task.
"""

from __future__ import annotations

from datetime import timedelta

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tidemark.functions.columns import notional_sum, total, utc_date, utc_floor
from tidemark.functions.ordered import ORDER_BLOCK, ORDER_BUCKET_SECONDS, with_previous, with_running_max


def exchange_breakdown(silver: DataFrame) -> DataFrame:
    """Per venue (exactly as sent, NULL its own group) and UTC day: trades,
    volume, notional and the venue's share of the day's notional. The share
    is a window over the small aggregated table, not over ticks."""
    per_venue = silver.groupBy(utc_date("event_time").alias("trade_date"), "exchange").agg(
        F.count(F.lit(1)).alias("trades"),
        total("volume").alias("volume"),
        notional_sum("price", "volume").alias("_notional"),
    )
    day = Window.partitionBy("trade_date")
    return per_venue.select(
        "trade_date",
        "exchange",
        "trades",
        "volume",
        F.col("_notional").alias("notional"),
        (F.col("_notional") / F.sum("_notional").over(day)).alias("notional_share"),
    )


def top_symbols_by_notional(silver: DataFrame, k: int = 10) -> DataFrame:
    """Each UTC day's k symbols with the largest notional (ties by symbol)."""
    per_symbol = silver.groupBy(utc_date("event_time").alias("trade_date"), "symbol").agg(
        notional_sum("price", "volume").alias("notional"),
        F.count(F.lit(1)).alias("trades"),
    )
    ranked = per_symbol.withColumn(
        "rank",
        F.row_number().over(
            Window.partitionBy("trade_date").orderBy(F.col("notional").desc(), F.col("symbol").asc())
        ),
    )
    return ranked.filter(F.col("rank") <= k).select("trade_date", "rank", "symbol", "notional", "trades")


def sequence_gaps(silver: DataFrame, block: int = ORDER_BLOCK) -> DataFrame:
    """Holes in each symbol's sequence numbers: neighbouring distinct numbers
    a < b with b - a > 1. Repeats count once. Neighbours are found per block
    of ``block`` numbers and stitched across blocks."""
    distinct = (
        silver.filter(F.col("sequence_number").isNotNull())
        .select("symbol", "sequence_number")
        .distinct()
    )
    prior = with_previous(
        distinct,
        keys=["symbol"],
        bucket=F.floor(F.col("sequence_number") / block),
        order=[F.col("sequence_number")],
        values=["sequence_number"],
    )
    return prior.filter(
        F.col("previous_sequence_number").isNotNull()
        & (F.col("sequence_number") > F.try_add("previous_sequence_number", F.lit(1)))
    ).select(
        "symbol",
        F.col("previous_sequence_number").alias("after_sequence"),
        F.col("sequence_number").alias("next_sequence"),
        F.try_subtract(F.try_subtract("sequence_number", "previous_sequence_number"), F.lit(1)).alias("missing"),
    )


def feed_gaps(
    silver: DataFrame, max_gap: timedelta = timedelta(minutes=5), bucket_seconds: int = ORDER_BUCKET_SECONDS
) -> DataFrame:
    """Silences longer than ``max_gap`` between a symbol's neighbouring
    distinct event times. No market calendar: overnight closes count."""
    distinct = silver.select("symbol", "event_time").distinct()
    prior = with_previous(
        distinct,
        keys=["symbol"],
        bucket=utc_floor("event_time", bucket_seconds),
        order=[F.col("event_time")],
        values=["event_time"],
    )
    gap_us = F.unix_micros("event_time") - F.unix_micros("previous_event_time")
    return prior.filter(
        F.col("previous_event_time").isNotNull() & (gap_us > F.lit(int(max_gap.total_seconds() * 1_000_000)))
    ).select(
        "symbol",
        F.col("previous_event_time").alias("gap_start"),
        F.col("event_time").alias("gap_end"),
        (gap_us / F.lit(1e6)).alias("gap_seconds"),
    )


def burst_sessions(
    silver: DataFrame, gap: timedelta = timedelta(minutes=2), bucket_seconds: int = ORDER_BUCKET_SECONDS
) -> DataFrame:
    """Activity sessions per symbol: a session continues while the next tick
    comes less than ``gap`` after the previous one.

    A tick starts a session when the previous tick is ``gap`` or more
    earlier; every tick then belongs to the latest session start at or
    before it. Both steps are bucketed scans, and the final grouping is on
    (symbol, session start)."""
    gap_us = int(gap.total_seconds() * 1_000_000)
    ticks = silver.select("symbol", "event_time", "volume")
    bucket = utc_floor("event_time", bucket_seconds)
    prior = with_previous(ticks, ["symbol"], bucket, [F.col("event_time")], ["event_time"])
    starts = prior.withColumn(
        "_start",
        F.when(
            F.col("previous_event_time").isNull()
            | (F.unix_micros("event_time") - F.unix_micros("previous_event_time") >= F.lit(gap_us)),
            F.col("event_time"),
        ),
    )
    sessions = with_running_max(starts, ["symbol"], bucket, [F.col("event_time")], "_start", "session_start")
    return sessions.groupBy("symbol", "session_start").agg(
        (F.max("event_time") + F.lit(gap)).alias("session_end"),
        F.count(F.lit(1)).alias("trade_count"),
        total("volume").alias("total_volume"),
    )
