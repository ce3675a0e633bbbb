"""Preparing tick feeds from plain trades, and labelled fault injection for
testing the alert rules.

Every random choice is a repeatable draw from a hash of (seed, purpose, row
id): the same seed gives the same output however the input is partitioned or
ordered, and no draw depends on another row. A draw is uniform on [0, 1)
with 53 bits of resolution.

Fault injectors change only the fields their fault touches and set the
producer's label. Applied in order (jumps, spikes, wide spreads, delays), a
later fault overwrites an earlier label, as a producer's single label field
would.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tidemark.functions.columns import utc_floor
from tidemark.functions.ordered import ORDER_BUCKET_SECONDS, with_row_number
from tidemark.schemas import TICK_FIELDS

DEFAULT_SEED = 42
NON_CRYPTO = "CRYPTO"


def uniform(seed: int, purpose: str, key: str | Column) -> Column:
    """Repeatable uniform draw in [0, 1) for one row."""
    key = F.col(key) if isinstance(key, str) else key
    bits = F.xxhash64(F.lit(int(seed)), F.lit(purpose), key).bitwiseAND(F.lit((1 << 53) - 1))
    return bits.cast("double") / F.lit(float(1 << 53))


def round4(c: Column) -> Column:
    """Rounds half up to four decimals."""
    return F.round(c, 4)


def number_ticks(trades: DataFrame, bucket_seconds: int = ORDER_BUCKET_SECONDS) -> DataFrame:
    """Adds a gap-free per-symbol ``sequence_number`` from 1 in emission
    order (``emitted_at``, then ``trade_id``). Numbered per (symbol, minute)
    plus the counts of the symbol's earlier minutes, so a busy symbol is not
    numbered in one task."""
    return with_row_number(
        trades,
        keys=["symbol"],
        bucket=utc_floor("emitted_at", bucket_seconds),
        order=[F.col("emitted_at"), F.col("trade_id")],
        name="sequence_number",
    )


def with_quotes(trades: DataFrame, seed: int = DEFAULT_SEED, key: str = "trade_id") -> DataFrame:
    """Adds bid and ask half a spread either side of the price; the spread is
    max(price * r, 0.01) with r uniform in [0.0001, 0.0015]."""
    ratio = F.lit(0.0001) + F.lit(0.0014) * uniform(seed, "quote_spread", key)
    spread = F.greatest(F.col("price") * ratio, F.lit(0.01))
    return trades.withColumns(
        {
            "bid": round4(F.col("price") - spread / 2),
            "ask": round4(F.col("price") + spread / 2),
        }
    )


def with_exchange(
    trades: DataFrame, instruments: DataFrame, seed: int = DEFAULT_SEED, key: str = "trade_id"
) -> DataFrame:
    """Adds a venue: 'CRYPTO' for symbols ending in 'USD', otherwise a draw
    from the symbol's listed venues other than 'CRYPTO' (unless it lists no
    other), or from all such venues for a symbol that is not listed or lists none.

    The instrument list is a small, fixed-size reference table; Spark
    broadcasts it to the join when its measured size allows. The fallback
    venue list is a scalar subquery evaluated once."""
    fallback = (
        instruments.select(F.explode("venues").alias("venue"))
        .filter(F.col("venue") != F.lit(NON_CRYPTO))
        .agg(F.array_sort(F.collect_set("venue")))
        .scalar()
    )
    listed = instruments.select("symbol", F.col("venues").alias("_venues"))
    joined = trades.join(listed, "symbol", "left")
    others = F.array_remove("_venues", NON_CRYPTO)
    choices = F.when(F.size(others) > 0, others).when(F.size("_venues") > 0, F.col("_venues")).otherwise(fallback)
    index = (F.floor(uniform(seed, "venue", key) * F.size(choices)) + 1).cast("int")
    venue = F.when(F.col("symbol").endswith("USD"), F.lit(NON_CRYPTO)).otherwise(F.element_at(choices, index))
    return joined.withColumn("exchange", venue).drop("_venues").select(*trades.columns, "exchange")


def _chosen(seed: int, fault: str, p: float) -> Column:
    return uniform(seed, fault, "event_id") < F.lit(float(p))


def inject_price_jumps(ticks: DataFrame, p: float = 0.03, seed: int = DEFAULT_SEED) -> DataFrame:
    """Moves the price of a share p of ticks 5-18% up or down (4 decimals);
    quotes shift by the same amount. Label ``price_jump``."""
    chosen = _chosen(seed, "price_jump", p)
    sign = F.when(uniform(seed, "price_jump_sign", "event_id") < 0.5, F.lit(-1.0)).otherwise(F.lit(1.0))
    size = F.lit(0.05) + F.lit(0.13) * uniform(seed, "price_jump_size", "event_id")
    moved = round4(F.col("price") * (F.lit(1.0) + sign * size))
    shift = moved - F.col("price")
    return ticks.withColumns(
        {
            "price": F.when(chosen, moved).otherwise(F.col("price")),
            "bid": F.when(chosen, round4(F.col("bid") + shift)).otherwise(F.col("bid")),
            "ask": F.when(chosen, round4(F.col("ask") + shift)).otherwise(F.col("ask")),
            "anomaly_hint": F.when(chosen, F.lit("price_jump")).otherwise(F.col("anomaly_hint")),
        }
    )


def inject_volume_spikes(ticks: DataFrame, p: float = 0.03, seed: int = DEFAULT_SEED) -> DataFrame:
    """Multiplies the volume of a share p of ticks by a whole factor from 8
    to 25. Label ``volume_spike``. A volume so large that the product exceeds a
    bigint stays as it is, without the label."""
    factor = (F.lit(8) + F.floor(F.lit(18.0) * uniform(seed, "volume_spike_factor", "event_id"))).cast("bigint")
    spiked = F.try_multiply(F.col("volume"), factor)
    chosen = _chosen(seed, "volume_spike", p) & (spiked.isNotNull() | F.col("volume").isNull())
    return ticks.withColumns(
        {
            "volume": F.when(chosen, spiked).otherwise(F.col("volume")),
            "anomaly_hint": F.when(chosen, F.lit("volume_spike")).otherwise(F.col("anomaly_hint")),
        }
    )


def inject_wide_spreads(ticks: DataFrame, p: float = 0.02, seed: int = DEFAULT_SEED) -> DataFrame:
    """Sets the quoted spread of a share p of ticks to 2-8% of the price,
    centred on it. Label ``wide_spread``."""
    chosen = _chosen(seed, "wide_spread", p)
    width = F.lit(0.02) + F.lit(0.06) * uniform(seed, "wide_spread_width", "event_id")
    spread = F.col("price") * width
    return ticks.withColumns(
        {
            "bid": F.when(chosen, round4(F.col("price") - spread / 2)).otherwise(F.col("bid")),
            "ask": F.when(chosen, round4(F.col("price") + spread / 2)).otherwise(F.col("ask")),
            "anomaly_hint": F.when(chosen, F.lit("wide_spread")).otherwise(F.col("anomaly_hint")),
        }
    )


def inject_delays(
    ticks: DataFrame, p: float = 0.02, max_delay: int = 120, seed: int = DEFAULT_SEED
) -> DataFrame:
    """Backdates the event time of a share p of ticks by 15 to ``max_delay``
    whole seconds. Label ``delayed_event``."""
    if max_delay < 15:
        raise ValueError("max_delay must be at least 15 seconds")
    chosen = _chosen(seed, "delayed_event", p)
    seconds = F.lit(15) + F.floor(F.lit(float(max_delay - 14)) * uniform(seed, "delay_seconds", "event_id"))
    backdated = F.timestamp_micros(F.unix_micros("event_time") - seconds.cast("bigint") * 1_000_000)
    return ticks.withColumns(
        {
            "event_time": F.when(chosen, backdated).otherwise(F.col("event_time")),
            "anomaly_hint": F.when(chosen, F.lit("delayed_event")).otherwise(F.col("anomaly_hint")),
        }
    )


def inject_duplicates(ticks: DataFrame, p: float = 0.01, seed: int = DEFAULT_SEED) -> DataFrame:
    """Resends a share p of ticks once: same fields, a producer time 1 to
    1,000 ms later (from the event time if it had none) and the label
    ``duplicate_event``. Originals are kept unchanged."""
    chosen = _chosen(seed, "duplicate_event", p)
    later_ms = (F.lit(1) + F.floor(F.lit(1000.0) * uniform(seed, "resend_delay", "event_id"))).cast("bigint")
    base = F.coalesce(F.col("producer_time"), F.col("event_time"))
    resent_at = F.timestamp_micros(F.unix_micros(base) + later_ms * 1000)
    copies = F.when(chosen, F.array(F.lit(False), F.lit(True))).otherwise(F.array(F.lit(False)))
    return (
        ticks.withColumn("_resend", F.explode(copies))
        .withColumns(
            {
                "producer_time": F.when(F.col("_resend"), resent_at).otherwise(F.col("producer_time")),
                "anomaly_hint": F.when(F.col("_resend"), F.lit("duplicate_event")).otherwise(F.col("anomaly_hint")),
            }
        )
        .drop("_resend")
    )


def make_labelled_ticks(
    trades: DataFrame,
    instruments: DataFrame,
    seed: int = DEFAULT_SEED,
    price_jump_rate: float = 0.03,
    volume_spike_rate: float = 0.03,
    wide_spread_rate: float = 0.02,
    delay_rate: float = 0.02,
    duplicate_rate: float = 0.01,
) -> DataFrame:
    """Plain trades to a quoted, numbered tick feed with labelled faults and
    resends (the eleven tick fields). Trades without a price or volume are
    skipped."""
    complete = trades.filter(F.col("price").isNotNull() & F.col("volume").isNotNull())
    numbered = number_ticks(complete)
    quoted = with_quotes(numbered, seed)
    placed = with_exchange(quoted, instruments, seed)
    ticks = placed.select(
        F.col("trade_id").alias("event_id"),
        "symbol",
        F.col("trade_time").alias("event_time"),
        "price",
        "volume",
        "bid",
        "ask",
        "exchange",
        "sequence_number",
        F.col("emitted_at").alias("producer_time"),
        F.lit("normal").alias("anomaly_hint"),
    )
    ticks = inject_price_jumps(ticks, price_jump_rate, seed)
    ticks = inject_volume_spikes(ticks, volume_spike_rate, seed)
    ticks = inject_wide_spreads(ticks, wide_spread_rate, seed)
    ticks = inject_delays(ticks, delay_rate, seed=seed)
    return inject_duplicates(ticks, duplicate_rate, seed).select(*TICK_FIELDS)
