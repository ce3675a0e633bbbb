"""Invariants of the derived tables over the largest test tables and the
tables with odd rows."""

import pytest
from pyspark.sql import functions as F

from tidemark import jobs
from tidemark.operators import anomalies, health, kpis


@pytest.fixture(scope="module", params=["sf0.1", "odd"])
def silver(spark, data_dir, request):
    source = data_dir / request.param
    if not source.exists():
        pytest.skip(f"{request.param} not present")
    return jobs._silver(spark, str(source)).cache()


def test_kpi_laws(silver):
    minute = kpis.symbol_kpis(silver).cache()
    assert minute.filter((F.col("vwap") < F.col("min_price")) | (F.col("vwap") > F.col("max_price"))).count() == 0
    assert minute.filter((F.col("avg_price") < F.col("min_price")) | (F.col("avg_price") > F.col("max_price"))).count() == 0
    totals = minute.agg(F.sum("trade_count").alias("n"), F.sum("total_volume").alias("v")).first()
    clean = silver.agg(F.count(F.lit(1)).alias("n"), F.sum("volume").alias("v")).first()
    assert (totals.n, totals.v) == (clean.n, clean.v)


def test_bar_and_daily_laws(silver):
    bars = kpis.ohlcv_bars(silver)
    inside = lambda c, lo, hi: (F.col(c) < F.col(lo)) | (F.col(c) > F.col(hi))
    assert bars.filter(inside("open", "low", "high") | inside("close", "low", "high") | inside("vwap", "low", "high")).count() == 0
    minute = kpis.symbol_kpis(silver).select(
        "window_start", "symbol", F.col("trade_count").alias("kpi_count"), "total_volume"
    )
    paired = bars.join(minute, ["window_start", "symbol"], "full_outer")
    assert paired.filter(~F.col("trade_count").eqNullSafe(F.col("kpi_count"))
                         | ~F.col("volume").eqNullSafe(F.col("total_volume"))).count() == 0
    daily = kpis.daily_symbol_summary(silver)
    assert daily.filter(inside("vwap", "low", "high") | inside("open", "low", "high") | inside("close", "low", "high")).count() == 0


def test_sliding_windows_count_each_tick_five_times(silver):
    sliding = kpis.sliding_vwap(silver)
    assert sliding.agg(F.sum("trade_count")).first()[0] == 5 * silver.count()


def test_health_totals_and_rollup(silver):
    found = anomalies.detect_anomalies(silver)
    board = health.market_health(silver, found)
    assert board.agg(F.sum("total_anomalies")).first()[0] == found.count()
    hourly = kpis.hourly_rollup(kpis.symbol_kpis(silver))
    direct = kpis.symbol_kpis(silver, "1 hour").withColumnRenamed("window_start", "hour_start")
    joined = hourly.alias("h").join(direct.alias("d"), ["hour_start", "symbol"])
    assert joined.count() == hourly.count() == direct.count()
    off = joined.filter(
        (F.col("h.trade_count") != F.col("d.trade_count"))
        | (F.abs(F.col("h.vwap") - F.col("d.vwap")) > 1e-9 * F.col("d.vwap"))
        | (F.abs(F.col("h.avg_price") - F.col("d.avg_price")) > 1e-9 * F.col("d.avg_price"))
    )
    assert off.count() == 0
