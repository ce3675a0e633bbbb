"""Cleaning, KPIs, alerts and health over hand-made edge rows, with the
expected values worked out by hand. Runs with ANSI mode on and off."""

from datetime import datetime, timezone

import pytest

from edge_rows import NOW, at, edge_raw
from tidemark.operators import anomalies, clean, health, kpis, parse, quality


def naive(ts: datetime) -> datetime:
    return ts.astimezone(timezone.utc).replace(tzinfo=None)


@pytest.fixture(params=["true", "false"], ids=["ansi", "legacy"])
def raw(spark, request):
    spark.conf.set("spark.sql.ansi.enabled", request.param)
    yield edge_raw(spark)
    spark.conf.set("spark.sql.ansi.enabled", "true")


def test_profile_counts_before_filtering(raw):
    row = quality.completeness_profile(parse.typed_ticks(raw)).first().asDict()
    assert row == {
        "parsed_rows_before_filter": 15,
        "non_null_event_id": 13,
        "non_null_symbol": 13,
        "non_null_event_time": 13,
        "non_null_price": 13,
        "non_null_volume": 13,
    }


def test_clean_rows(raw):
    silver = {r.event_id: r for r in clean.clean_ticks(raw, NOW).collect()}
    assert sorted(silver) == ["a1", "a2", "a3", "a4", "m1"]
    assert silver["a1"].anomaly_hint == "normal"
    assert {k: r.event_delay_seconds for k, r in silver.items()} == {"a1": 1, "a2": 1, "a3": 60, "a4": 59, "m1": -1}
    assert {k: r.spread for k, r in silver.items()} == {"a1": 1.0, "a2": 1.0, "a3": 2.0, "a4": None, "m1": -1.0}
    assert silver["a4"].event_time == naive(at("10:01:00"))
    assert silver["a4"].price == 102.0 and silver["a4"].volume == 9999
    assert all(r.silver_processed_time == naive(NOW) for r in silver.values())


def test_rejection_reasons(raw):
    reasons = sorted(r.reason for r in clean.rejected_ticks(raw).collect())
    assert reasons == sorted([
        "bad_price", "bad_volume", "bad_price", "bad_event_time", "missing_event_id",
        "missing_symbol", "bad_volume", "bad_price", "malformed",
    ])


def test_kpis(raw):
    silver = clean.clean_ticks(raw, NOW)
    rows = {(r.window_start, r.symbol): r for r in kpis.symbol_kpis(silver, now=NOW).collect()}
    aapl0 = rows[(naive(at("10:00:00")), "AAPL")]
    assert (aapl0.trade_count, aapl0.total_volume, aapl0.avg_price, aapl0.vwap, aapl0.avg_spread,
            aapl0.max_event_delay_seconds) == (2, 400, 105.0, 107.5, 1.0, 1)
    msft = rows[(naive(at("10:00:00")), "MSFT")]
    assert (msft.trade_count, msft.total_volume, msft.vwap, msft.avg_spread) == (1, 10, 400.0, -1.0)
    aapl1 = rows[(naive(at("10:01:00")), "AAPL")]
    assert (aapl1.trade_count, aapl1.total_volume, aapl1.avg_price, aapl1.avg_spread,
            aapl1.max_event_delay_seconds) == (2, 19999, 101.0, 2.0, 60)
    assert aapl1.vwap == pytest.approx(100.99994999749987, rel=1e-15)
    assert aapl1.window_end == naive(at("10:02:00"))


def test_alerts_and_rule_union(raw):
    silver = clean.clean_ticks(raw, NOW)
    found = anomalies.detect_anomalies(silver, now=NOW)
    got = sorted((r.event_id, r.anomaly_type, r.observed_value) for r in found.collect())
    assert got == [
        ("a2", "price_jump", 110.0),
        ("a3", "delayed_event", 60.0),
        ("a3", "volume_spike", 10000.0),
        ("a3", "wide_spread", 0.02),
    ]
    union = (
        anomalies.volume_spikes(silver)
        .unionByName(anomalies.wide_spreads(silver))
        .unionByName(anomalies.delayed_events(silver))
        .unionByName(anomalies.price_jumps(silver))
    )
    assert sorted(map(tuple, union.collect())) == sorted(map(tuple, found.drop("gold_processed_time").collect()))


def test_health(raw):
    silver = clean.clean_ticks(raw, NOW)
    found = anomalies.detect_anomalies(silver, now=NOW)
    rows = {r.symbol: r for r in health.market_health(silver, found, NOW).collect()}
    aapl, msft = rows["AAPL"], rows["MSFT"]
    assert (aapl.latest_event_time, aapl.last_price, aapl.total_events, aapl.total_volume,
            aapl.max_event_delay_seconds, aapl.total_anomalies, aapl.freshness_status) == (
        naive(at("10:01:00")), 102.0, 4, 20399, 60, 4, "FRESH")
    assert (msft.total_anomalies, msft.freshness_status, msft.max_event_delay_seconds) == (0, "STALE", -1)


def test_one_json_parse_in_clean_plan(raw):
    plan = clean.clean_ticks(raw, NOW)._jdf.queryExecution().executedPlan().toString()
    assert plan.count("from_json") == 1
    assert "PythonUDF" not in plan and "BatchEvalPython" not in plan


def test_one_scan_for_all_rules(spark, raw, scratch_dir):
    path = f"{scratch_dir}/raw"
    raw.write.parquet(path)
    silver_path = f"{scratch_dir}/silver"
    clean.clean_ticks(spark.read.parquet(path), NOW).write.parquet(silver_path)
    found = anomalies.detect_anomalies(spark.read.parquet(silver_path), now=NOW)
    plan = found._jdf.queryExecution().executedPlan().toString()
    assert plan.count("FileScan parquet") == 1
    assert "Exchange" not in plan
