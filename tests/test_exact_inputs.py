"""Valid ticks with extreme numbers, and text that only resembles a tick."""

import math
from datetime import datetime, timezone

import pytest
from pyspark.sql import functions as F

from tidemark.functions.columns import exact_sum, iso_instant
from tidemark.operators import activity, kpis, models, parse, prepare
from tidemark.schemas import RAW_SCHEMA

AT = datetime(2024, 1, 1, 10, tzinfo=timezone.utc)
SCHEMA = "event_id string, symbol string, event_time timestamp, price double, volume long, bid double, ask double, exchange string, sequence_number long, spread double, mid_price double, notional double, event_delay_seconds long"


def ticks(spark, *trades):
    rows = [(str(i), "A", AT, p, v, None, None, "X", i, None, None, None, 0) for i, (p, v) in enumerate(trades)]
    return spark.createDataFrame(rows, SCHEMA)


@pytest.mark.parametrize(
    ("trades", "vwap", "average", "notional"),
    [
        ([(2.0, 2 * 10**17), (4.0, 2 * 10**17)], 3.0, 3.0, 1.2e18),
        ([(100.0, 1), (5e12, 1)], 2.50000000005e12, 2.50000000005e12, 5.0000000001e12),
        ([(1.2e-9, 10**9)], 1.2e-9, 1.2e-9, 1.2),
        ([(1e-15, 3), (3e-15, 1)], 1.5e-15, 2e-15, 6e-15),
        ([(5.0, 2**63 - 1)], 5.0, 5.0, 5.0 * 2**63),
    ],
)
def test_sums_hold_every_valid_tick(spark, trades, vwap, average, notional):
    silver = ticks(spark, *trades)
    row = kpis.symbol_kpis(silver, "1 minute", AT).first()
    assert row["vwap"] == pytest.approx(vwap, rel=1e-12) and row["avg_price"] == pytest.approx(average, rel=1e-12)
    assert row["total_volume"] == sum(v for _, v in trades)
    day = kpis.daily_symbol_summary(silver).first()
    assert day["notional"] == pytest.approx(notional, rel=1e-12) and day["vwap"] == pytest.approx(vwap, rel=1e-12)
    assert activity.exchange_breakdown(silver).first()["notional"] == pytest.approx(notional, rel=1e-12)


def test_volumes_beyond_a_bigint_do_not_stop_a_job(spark):
    row = kpis.symbol_kpis(ticks(spark, (5.0, 2**63 - 1), (7.0, 2**63 - 1)), "1 minute", AT).first()
    assert row["total_volume"] is None and row["vwap"] == pytest.approx(6.0)


def test_rollup_and_forecast_of_volumes_beyond_a_bigint(spark):
    minutes = [ticks(spark, (5.0, 2**63 - 1)), ticks(spark, (7.0, 2**63 - 1)).withColumn("event_time", F.col("event_time") + F.expr("INTERVAL 1 MINUTE"))]
    windows = kpis.symbol_kpis(minutes[0].union(minutes[1]), "1 minute", AT)
    hour = kpis.hourly_rollup(windows).first()
    assert hour["total_volume"] is None and hour["vwap"] == pytest.approx(6.0) and hour["trade_count"] == 2
    assert models.volume_forecast(windows).first()["forecast_volume"] == pytest.approx(2**63)


def test_sums_do_not_depend_on_the_order_of_rows(spark):
    values = [(i % 97 * 1e6 + i / 7,) for i in range(5000)] + [(0.1,), (-3.7,), (0.0,)]
    frame = spark.createDataFrame(values, "x double")
    found = {frame.repartition(n).orderBy(F.rand(n)).agg(exact_sum("x")).first()[0] for n in (1, 3, 7)}
    assert len(found) == 1 and found.pop() == pytest.approx(math.fsum(x for x, in values), rel=1e-15)


def test_large_volumes_get_no_spike(spark):
    trades = ticks(spark, *[(5.0, 2**61)] * 50, (5.0, 100)).withColumn("anomaly_hint", F.lit("normal"))
    found = prepare.inject_volume_spikes(trades, 1.0).collect()
    assert {r["volume"] for r in found if r["anomaly_hint"] == "normal"} == {2**61}
    assert [800 <= r["volume"] <= 2500 for r in found if r["anomaly_hint"] == "volume_spike"] == [True]


def test_sequence_numbers_at_both_ends_of_the_range(spark):
    ends = ticks(spark, (1.0, 1), (1.0, 1), (1.0, 1)).withColumn("sequence_number", F.element_at(F.array(*map(F.lit, (-(2**63), 5, 2**63 - 1))), F.col("sequence_number").cast("int") + 1))
    found = sorted(map(tuple, activity.sequence_gaps(ends).collect()))
    assert found == [("A", -(2**63), 5, None), ("A", 5, 2**63 - 1, 2**63 - 7)]


GOOD = '{"event_id":"1","symbol":"A","price":"2.5"}'
# Deliberately malformed messages, made up for the test.
BAD = [
    GOOD + " junk", GOOD + GOOD, GOOD + "," + GOOD, GOOD + "] junk", GOOD + ']{"a":1}', GOOD.replace('"', "'"), f"[{GOOD}]",
    "null", "5", '"text"', "", "{bad", '{"symbol":"A","price":NaN}',
]


def test_strict_parse_knows_three_quoted_words(spark):
    words = ["NaN", "Infinity", "-Infinity", "+INF", "INF", "-INF", "+Infinity", "1.5"]
    rows = [(None, None, None, AT, None, f'{{"price":"{w}","bid":2.5}}', AT, "files") for w in words]
    found = parse.parse_ticks_strict(spark.createDataFrame(rows, RAW_SCHEMA).coalesce(1)).collect()
    assert [str(r["price"]) for r in found] == ["nan", "inf", "-inf"] + ["None"] * 5
    assert {r["bid"] for r in found} == {2.5}


def test_strict_parse_refuses_bare_words(spark):
    texts = ['{"event_id":"1","price":NaN}', '{"event_id":"1","volume":-Infinity}', '{"event_id":"1","symbol":"NaN Inc","price":2.5}']
    rows = [(None, None, None, AT, None, t, AT, "files") for t in texts]
    found = parse.parse_ticks_strict(spark.createDataFrame(rows, RAW_SCHEMA).coalesce(1)).collect()
    assert [(r["event_id"], r["price"]) for r in found] == [(None, None), (None, None), ("1", 2.5)]


def test_time_offsets(spark):
    texts = ["2024-01-01T12:00:00+02", "2024-01-01T12:00:00+0200", "2024-01-01T12:00:00.000+02:00", "2024-01-01 10:00:00", "2024-01-01T10:00:00Z"]
    bad = ["2024-01-01T10:00:00Z\n", "2024-01-01T10:00:00+2", "2024-01-01"]
    frame = spark.createDataFrame([(t,) for t in texts + bad], "t string").coalesce(1)
    found = [r[0] for r in frame.select(F.unix_seconds(iso_instant("t"))).collect()]
    assert found == [int(AT.timestamp())] * len(texts) + [None] * len(bad)


def test_only_usd_symbols_and_pure_lists_get_the_crypto_venue(spark):
    trades = spark.range(300).select(F.col("id").cast("string").alias("trade_id"), F.element_at(F.array(*map(F.lit, "MCZ")), (F.col("id") % 3 + 1).cast("int")).alias("symbol"))
    listed = spark.createDataFrame([("M", ["NASDAQ", "CRYPTO"]), ("C", ["CRYPTO"])], "symbol string, venues array<string>")
    found = prepare.with_exchange(trades, listed).groupBy("symbol").agg(F.collect_set("exchange").alias("e")).collect()
    assert {r["symbol"]: r["e"] for r in found} == {"M": ["NASDAQ"], "C": ["CRYPTO"], "Z": ["NASDAQ"]}
