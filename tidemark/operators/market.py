"""Prices against the rest of the market: trades against the quote in force,
ticks against their symbol's recent average, and one index over all members."""

from __future__ import annotations

from datetime import timedelta

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tidemark.functions.columns import exact_mean, is_finite, tick_order_key, utc_floor
from tidemark.functions.ordered import ORDER_BUCKET_SECONDS, with_running_max


def trade_execution_quality(
    trades: DataFrame, silver: DataFrame, bucket_seconds: int = ORDER_BUCKET_SECONDS
) -> DataFrame:
    """Each trade with the latest uncrossed quote of its symbol at that moment.

    ``slippage`` is the trade price's distance from the mid price as a share of
    it; ``position`` tells whether the price lies inside the quote. A trade
    before its symbol's first quote is ``no_quote``. Without a finite price
    there is neither slippage nor position.

    Trades and quotes are put in one order of time, in which the quote in force
    is the greatest so far; that scan runs per (symbol, minute)."""
    quote = F.struct(
        "event_time",
        F.coalesce("sequence_number", F.lit(-1)).alias("sequence_number"),
        "event_id",
        "bid",
        "ask",
        "mid_price",
    )
    quotes = silver.filter((F.col("bid") > 0) & (F.col("bid") <= F.col("ask"))).select(
        "symbol", F.col("event_time").alias("trade_time"), quote.alias("quote"), F.lit(False).alias("is_trade")
    )
    prints = trades.select("trade_id", "symbol", "trade_time", "price", F.lit(True).alias("is_trade"))
    matched = with_running_max(
        prints.unionByName(quotes, allowMissingColumns=True),
        keys=["symbol"],
        bucket=utc_floor("trade_time", bucket_seconds),
        order=[F.col("trade_time"), F.col("is_trade")],
        value="quote",
        name="in_force",
    ).filter("is_trade")
    price, bid, ask, mid = F.col("price"), F.col("in_force.bid"), F.col("in_force.ask"), F.col("in_force.mid_price")
    age = F.unix_micros("trade_time") - F.unix_micros("in_force.event_time")
    position = (
        F.when(F.col("in_force").isNull(), "no_quote")
        .when(price.isNull() | ~is_finite(price), F.lit(None))
        .when(price > ask, "above_ask")
        .when(price < bid, "below_bid")
        .otherwise("inside")
    )
    return matched.select(
        "trade_id",
        "symbol",
        "trade_time",
        "price",
        bid.alias("bid"),
        ask.alias("ask"),
        mid.alias("mid_price"),
        (age / F.lit(1e6)).alias("quote_age_seconds"),
        F.when(is_finite(price), (price - mid) / mid).alias("slippage"),
        position.alias("position"),
    )


def vwap_deviation_alerts(
    silver: DataFrame, length: timedelta = timedelta(minutes=5), threshold: float = 0.05
) -> DataFrame:
    """Ticks whose price is at least ``threshold`` away from the VWAP of their
    symbol's ticks in the ``length`` before them, for feeds without labels.

    Time is cut into spans of ``length``. What precedes a tick is then the start
    of its own span and the end of the span before. Both are running sums, one
    forwards and one backwards, so a busy symbol costs a sort per span instead
    of a new sum per tick, and no large volume is ever subtracted again. For the
    second sum, each tick appears once more, ``length`` later."""
    span = int(length.total_seconds() * 1_000_000)
    twice = silver.select(
        "symbol",
        F.explode(F.array(F.lit(0), F.lit(span))).alias("shift"),
        F.unix_micros("event_time").alias("micros"),
        F.struct("event_id", "event_time", "price", "anomaly_hint").alias("tick"),
        F.col("volume").cast("double").alias("weight"),
        (F.col("price") * F.col("volume").cast("double")).alias("value"),
    ).select(
        "symbol",
        F.when(F.col("shift") == 0, F.col("tick")).alias("tick"),
        (F.col("micros") + F.col("shift")).alias("at"),
        "weight",
        "value",
    )
    spans = Window.partitionBy("symbol", "span")
    own = spans.orderBy("at").rangeBetween(Window.unboundedPreceding, -1)
    before = spans.orderBy(F.desc("at")).rangeBetween(Window.unboundedPreceding, Window.currentRow)

    def trailing(name: str):
        here = F.sum(F.when(F.col("tick").isNotNull(), F.col(name))).over(own)
        earlier = F.sum(F.when(F.col("tick").isNull(), F.col(name))).over(before)
        return F.coalesce(here, F.lit(0.0)) + F.coalesce(earlier, F.lit(0.0))

    summed = (
        twice.withColumn("span", F.floor((F.col("at") - F.pmod("at", F.lit(span))) / span))
        .withColumns({"trailing_weight": trailing("weight"), "trailing_value": trailing("value")})
        .filter(F.col("tick").isNotNull() & (F.col("trailing_weight") > 0))
    )
    return (
        summed.select("symbol", "tick.*", (F.col("trailing_value") / F.col("trailing_weight")).alias("trailing_vwap"))
        .withColumn("deviation", F.col("price") / F.col("trailing_vwap") - 1)
        .filter(F.abs("deviation") >= F.lit(float(threshold)))
        .select("event_id", "symbol", "event_time", "price", "trailing_vwap", "deviation", "anomaly_hint")
    )


def market_index(silver: DataFrame, instruments: DataFrame) -> DataFrame:
    """Per UTC minute with ticks: 100 times the mean of last price / base price
    over all active instruments that have traded so far.

    Ticks are first reduced to one row per member and minute. Minutes with ticks
    are numbered, and each member's row is repeated up to its next one; these
    repeats are summed where they arise. There are as many as members times
    minutes, however many ticks there are."""
    base = F.col("base_price")
    members = instruments.filter(F.col("active") & is_finite(base) & (base > 0)).select("symbol", "base_price")
    last = (
        silver.join(members, "symbol")
        .groupBy("symbol", utc_floor("event_time", 60).alias("minute_start"))
        .agg(
            F.count(F.lit(1)).alias("ticks"),
            F.max_by(F.col("price") / F.col("base_price"), tick_order_key()).alias("level"),
        )
    )
    everything = Window.partitionBy(F.lit(0))
    minutes = last.select("minute_start").distinct().select(
        "minute_start",
        F.row_number().over(everything.orderBy("minute_start")).alias("minute"),
        F.count(F.lit(1)).over(everything).cast("int").alias("minutes"),
    )
    following = F.lead("minute").over(Window.partitionBy("symbol").orderBy("minute"))
    held = last.join(minutes, "minute_start").withColumn("until", F.coalesce(following - 1, F.col("minutes")))
    levels = (
        held.select("level", "ticks", F.posexplode(F.sequence("minute", "until")).alias("later", "minute"))
        .groupBy("minute")
        .agg(
            F.sum(F.when(F.col("later") == 0, F.col("ticks"))).alias("ticks"),
            F.count(F.lit(1)).alias("members"),
            (exact_mean("level") * 100).alias("index_level"),
        )
    )
    return levels.join(minutes, "minute").select("minute_start", "ticks", "members", "index_level")
