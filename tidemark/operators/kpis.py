"""Time-bucketed trading metrics over clean ticks.

Every metric here is a ``groupBy`` on (time bucket, symbol): Spark combines
partial aggregates map-side, so a busy symbol costs one partial row per map
task and window rather than a hot reducer. Prices are summed as decimals
(see ``tidemark.functions.columns``) so results do not depend on partitioning.
"""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tidemark.functions.columns import (
    clock,
    exact_mean,
    exact_sum,
    notional_sum,
    tick_order_key,
    total,
    utc_date,
    utc_floor,
    vwap,
    within,
)
from tidemark.schemas import KPI_COLUMNS, KPI_WIDTH


def symbol_kpis(
    silver: DataFrame, width: str = KPI_WIDTH, now: datetime | Column | None = None
) -> DataFrame:
    """Per symbol and tumbling window (aligned to the epoch): trade count,
    volume, average/min/max price, VWAP, average spread (NULLs skipped) and
    the largest delay. Windows without ticks give no row."""
    return (
        silver.groupBy(F.window("event_time", width).alias("window"), "symbol")
        .agg(
            F.count(F.lit(1)).alias("trade_count"),
            total("volume").alias("total_volume"),
            exact_mean("price").alias("avg_price"),
            F.min("price").alias("min_price"),
            F.max("price").alias("max_price"),
            vwap("price", "volume").alias("vwap"),
            exact_mean("spread").alias("avg_spread"),
            F.max("event_delay_seconds").alias("max_event_delay_seconds"),
        )
        .select(
            F.col("window.start").alias("window_start"),
            F.col("window.end").alias("window_end"),
            "*",
        )
        .withColumn("gold_processed_time", clock(now))
        .select(*KPI_COLUMNS)
    )


def ohlcv_bars(silver: DataFrame, width: str = KPI_WIDTH) -> DataFrame:
    """Open, high, low, close, volume bars per symbol and tumbling window.

    Open and close are the prices of the first and last tick by (event time,
    sequence number with NULL as -1, event id)."""
    key = tick_order_key()
    return (
        silver.groupBy(F.window("event_time", width).alias("window"), "symbol")
        .agg(
            F.min_by("price", key).alias("open"),
            F.max("price").alias("high"),
            F.min("price").alias("low"),
            F.max_by("price", key).alias("close"),
            total("volume").alias("volume"),
            F.count(F.lit(1)).alias("trade_count"),
            vwap("price", "volume").alias("vwap"),
        )
        .select(
            F.col("window.start").alias("window_start"),
            F.col("window.end").alias("window_end"),
            "symbol",
            "open",
            "high",
            "low",
            "close",
            "volume",
            "trade_count",
            "vwap",
        )
    )


def sliding_vwap(silver: DataFrame, length: str = "5 minutes", slide: str = "1 minute") -> DataFrame:
    """VWAP and volume over overlapping windows [s, s + length), s on whole
    multiples of ``slide``. Each tick is expanded into its windows inside the
    map stage and combined before the shuffle."""
    return (
        silver.groupBy(F.window("event_time", length, slide).alias("window"), "symbol")
        .agg(
            F.count(F.lit(1)).alias("trade_count"),
            total("volume").alias("total_volume"),
            vwap("price", "volume").alias("vwap"),
        )
        .select(
            F.col("window.start").alias("window_start"),
            F.col("window.end").alias("window_end"),
            "symbol",
            "trade_count",
            "total_volume",
            "vwap",
        )
    )


def daily_symbol_summary(silver: DataFrame) -> DataFrame:
    """Per symbol and UTC day: trades, volume, notional, VWAP, open, close,
    high, low and the day's return (close / open - 1)."""
    key = tick_order_key()
    return (
        silver.groupBy(utc_date("event_time").alias("trade_date"), "symbol")
        .agg(
            F.count(F.lit(1)).alias("trades"),
            total("volume").alias("volume"),
            notional_sum("price", "volume").alias("notional"),
            vwap("price", "volume").alias("vwap"),
            F.min_by("price", key).alias("open"),
            F.max_by("price", key).alias("close"),
            F.max("price").alias("high"),
            F.min("price").alias("low"),
        )
        .select(
            "trade_date",
            "symbol",
            "trades",
            "volume",
            "notional",
            "vwap",
            "open",
            "close",
            "high",
            "low",
            (F.col("close") / F.col("open") - 1).alias("day_return"),
        )
    )


def hourly_rollup(kpis: DataFrame) -> DataFrame:
    """Rolls one-minute KPI rows up to UTC hours without rereading ticks:
    counts and volumes add, averages are re-weighted by their counts,
    rounded to eight places to undo the division. A volume
    beyond a bigint is NULL, as in the minute rows."""
    known = F.count("total_volume") == F.count(F.lit(1))
    return (
        kpis.groupBy(utc_floor("window_start", 3600).alias("hour_start"), "symbol")
        .agg(
            F.sum("trade_count").alias("trade_count"),
            F.when(known, total("total_volume")).alias("total_volume"),
            F.when(known, F.sum(F.col("total_volume").cast("double"))).alias("_weight"),
            exact_sum(F.round(F.col("avg_price") * F.col("trade_count"), 8)).alias("_price_sum"),
            F.min("min_price").alias("min_price"),
            F.max("max_price").alias("max_price"),
            exact_sum(F.round(F.col("vwap") * F.col("total_volume"), 8)).alias("_notional"),
            F.max("max_event_delay_seconds").alias("max_event_delay_seconds"),
        )
        .select(
            "hour_start",
            "symbol",
            "trade_count",
            "total_volume",
            within(F.col("_price_sum") / F.col("trade_count"), F.col("min_price"), F.col("max_price")).alias("avg_price"),
            "min_price",
            "max_price",
            within(F.col("_notional") / F.col("_weight"), F.col("min_price"), F.col("max_price")).alias("vwap"),
            "max_event_delay_seconds",
        )
    )


def return_volatility(bars: DataFrame) -> DataFrame:
    """Realised volatility per symbol and UTC day from one-minute bars.

    Each bar after the day's first gives ln(close / previous close); empty
    minutes are skipped. A symbol-day holds at most 1,440 one-minute bars, so
    the window over it is bounded whatever the tick volume."""
    day = utc_date("window_start")
    framed = bars.withColumn("trade_date", day)
    w = Window.partitionBy("symbol", "trade_date").orderBy("window_start")
    returns = framed.withColumn("ret", F.ln(F.col("close") / F.lag("close").over(w)))
    return returns.groupBy("trade_date", "symbol").agg(
        F.count(F.lit(1)).alias("bars"),
        F.count("ret").alias("returns"),
        F.coalesce(F.sum(F.col("ret") * F.col("ret")), F.lit(0.0)).alias("realized_variance"),
        F.stddev_samp("ret").alias("volatility"),
    )
