"""Laws of feed preparation and labelled fault injection."""

import math

import pytest
from pyspark.sql import functions as F

from tidemark import jobs
from tidemark.operators import prepare
from tidemark.schemas import TICK_FIELDS


@pytest.fixture(scope="module")
def ticks(spark, data_dir):
    return jobs._silver(spark, str(data_dir / "sf0.01")).select(*TICK_FIELDS).cache()


def share_ok(chosen: int, n: int, p: float) -> bool:
    return abs(chosen / n - p) <= 5 * math.sqrt(p * (1 - p) / n) + 1 / n


def changed(before, after, column):
    joined = before.alias("b").join(after.alias("a"), "event_id")
    return joined.filter(~F.col(f"b.{column}").eqNullSafe(F.col(f"a.{column}")))


@pytest.mark.parametrize(
    "inject, p, fields",
    [
        (prepare.inject_price_jumps, 0.03, {"price", "bid", "ask", "anomaly_hint"}),
        (prepare.inject_volume_spikes, 0.03, {"volume", "anomaly_hint"}),
        (prepare.inject_wide_spreads, 0.02, {"bid", "ask", "anomaly_hint"}),
        (prepare.inject_delays, 0.02, {"event_time", "anomaly_hint"}),
    ],
)
def test_injection_share_fields_and_repeatability(ticks, inject, p, fields):
    out = inject(ticks, p=p, seed=11).cache()
    n = ticks.count()
    assert out.count() == n
    label = {"inject_price_jumps": "price_jump", "inject_volume_spikes": "volume_spike",
             "inject_wide_spreads": "wide_spread", "inject_delays": "delayed_event"}[inject.__name__]
    purpose = label
    chosen_ids = ticks.filter(prepare.uniform(11, purpose, "event_id") < p).select("event_id")
    assert out.join(chosen_ids, "event_id", "left_semi").filter(F.col("anomaly_hint") != label).count() == 0
    unchosen = out.join(chosen_ids, "event_id", "left_anti")
    assert unchosen.exceptAll(ticks.join(chosen_ids, "event_id", "left_anti")).count() == 0
    assert share_ok(chosen_ids.count(), n, p)
    for column in set(TICK_FIELDS) - fields - {"event_id"}:
        assert changed(ticks, out, column).count() == 0, column
    again = inject(ticks.repartition(3), p=p, seed=11)
    assert out.exceptAll(again).count() == 0


def test_chosen_share_within_bound(ticks):
    n = ticks.count()
    for purpose, p in [("price_jump", 0.03), ("volume_spike", 0.03), ("wide_spread", 0.02), ("delayed_event", 0.02), ("duplicate_event", 0.01)]:
        chosen = ticks.filter(prepare.uniform(11, purpose, "event_id") < p).count()
        assert share_ok(chosen, n, p), purpose


def test_volume_spike_is_whole_multiple(ticks):
    out = prepare.inject_volume_spikes(ticks, p=0.5, seed=3)
    ratios = changed(ticks, out, "volume").select((F.col("a.volume") / F.col("b.volume")).alias("r"))
    values = [r.r for r in ratios.collect()]
    assert values and all(v == int(v) and 8 <= v <= 25 for v in values)


def test_delays_are_whole_seconds_in_range(ticks):
    out = prepare.inject_delays(ticks, p=0.5, max_delay=120, seed=3)
    moved = changed(ticks, out, "event_time").select(
        ((F.unix_micros("b.event_time") - F.unix_micros("a.event_time")) / 1e6).alias("d")
    )
    values = [r.d for r in moved.collect()]
    assert values and all(v == int(v) and 15 <= v <= 120 for v in values)


def test_duplicates_round_trip(ticks):
    out = prepare.inject_duplicates(ticks, p=0.05, seed=5)
    extra = out.count() - ticks.count()
    assert share_ok(extra, ticks.count(), 0.05)
    with_time = ticks.filter(F.col("producer_time").isNotNull())
    kept = (
        out.join(with_time.select("event_id"), "event_id", "left_semi")
        .groupBy("event_id")
        .agg(F.min_by(F.struct(*TICK_FIELDS), F.col("producer_time")).alias("t"))
        .select("t.*")
    )
    assert kept.exceptAll(with_time).count() == 0 and with_time.exceptAll(kept).count() == 0
    resends = out.filter(F.col("anomaly_hint") == "duplicate_event").join(
        ticks.filter(F.col("anomaly_hint") == "duplicate_event").select("event_id"), "event_id", "left_anti"
    )
    later = resends.alias("r").join(ticks.alias("t"), "event_id").filter(
        F.col("t.producer_time").isNotNull() & ~(F.col("r.producer_time") > F.col("t.producer_time"))
    )
    assert later.count() == 0


def test_quotes_bracket_price(spark, data_dir):
    trades = jobs.table(spark, str(data_dir / "sf0.01"), "trade_prints")
    quoted = prepare.with_quotes(trades, seed=1).filter(F.col("price").isNotNull())
    assert quoted.filter(~((F.col("bid") <= F.col("price")) & (F.col("price") <= F.col("ask")))).count() == 0
    width = F.col("ask") - F.col("bid")
    lo = F.greatest(F.col("price") * 0.0001, F.lit(0.01))
    hi = F.greatest(F.col("price") * 0.0015, F.lit(0.01))
    assert quoted.filter((width < lo - 0.00011) | (width > hi + 0.00011)).count() == 0
    nulls = prepare.with_quotes(trades, seed=1).filter(F.col("price").isNull())
    assert nulls.filter(F.col("bid").isNotNull() | F.col("ask").isNotNull()).count() == 0


def test_exchange_rules(spark, data_dir):
    source = str(data_dir / "sf0.01")
    trades, instruments = jobs.table(spark, source, "trade_prints"), jobs.table(spark, source, "instruments")
    placed = prepare.with_exchange(trades, instruments, seed=2)
    assert placed.count() == trades.count()
    usd = placed.filter(F.col("symbol").endswith("USD"))
    assert usd.filter(F.col("exchange") != "CRYPTO").count() == 0
    own = placed.join(instruments.select("symbol", "venues"), "symbol", "left")
    bad = own.filter(
        ~F.col("symbol").endswith("USD")
        & (F.col("exchange") == "CRYPTO")
        & ~F.coalesce(F.array_join(F.col("venues"), ",") == "CRYPTO", F.lit(False))
    )
    assert bad.count() == 0
    listed = own.filter(~F.col("symbol").endswith("USD") & (F.size("venues") > 0))
    assert listed.filter(~F.array_contains("venues", F.col("exchange"))).count() == 0


def test_numbering_is_gap_free_and_split_independent(spark, data_dir):
    trades = jobs.table(spark, str(data_dir / "sf0.01"), "trade_prints")
    numbered = prepare.number_ticks(trades, bucket_seconds=600)
    per_symbol = numbered.groupBy("symbol").agg(
        F.count(F.lit(1)).alias("n"), F.min("sequence_number").alias("lo"), F.max("sequence_number").alias("hi"),
        F.count_distinct("sequence_number").alias("d"),
    )
    assert per_symbol.filter((F.col("lo") != 1) | (F.col("hi") != F.col("n")) | (F.col("d") != F.col("n"))).count() == 0
    again = prepare.number_ticks(trades.repartition(5), bucket_seconds=86400)
    assert numbered.exceptAll(again).count() == 0
