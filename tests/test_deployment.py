"""The ingest-and-refresh command, guarded publishing, and restarts of streams."""

import json

import pytest
from pyspark.sql import functions as F

from edge_rows import at
from tidemark import feed
from tidemark.plans.guarded import guarded_refresh, published
from tidemark.schemas import CLEAN_TABLE, RAW_SCHEMA
from tidemark.sources.tables import write_once
from tidemark.streaming import continuous


def _message(event_id, volume=10, price=100):
    # Made-up tick for the test.
    return json.dumps({"event_id": event_id, "symbol": "AAPL", "event_time": "2024-01-01T10:00:00Z", "price": price, "volume": volume})


def _raw(spark, *ids):
    rows = [(None, None, None, at("10:00:06"), None, _message(i), at("10:00:06"), "files") for i in ids]
    return spark.createDataFrame(rows, RAW_SCHEMA)


@pytest.mark.parametrize("raw_format", ["parquet", "orc"])
def test_command_lands_files_once_and_refreshes(spark, scratch_dir, raw_format):
    landing = f"{scratch_dir}/landing"
    spark.createDataFrame([(_message("a"),), (_message("b", 6000),), ("{bad",)], "line string").coalesce(1).write.text(landing)
    namespace = "spark_catalog.feed_" + scratch_dir.rsplit("-", 1)[-1].lower()
    argv = [
        "files", "--landing", landing, "--root", f"{scratch_dir}/market", "--namespace", namespace, "--raw-format", raw_format, "--table-format", raw_format,
        "--volume-threshold", "5000", "--delay-threshold", "1e12", "--now", "2024-01-01T11:00:00",
    ]
    expected = {"bronze_ticks_raw": 3, "silver_ticks_clean": 2, "gold_symbol_kpis": 1, "gold_anomalies": 1, "gold_market_health": 1}
    before = spark.catalog.currentDatabase()
    assert {r.table_name: r.row_count for r in feed.run(spark, argv).collect()} == expected
    assert {r.table_name: r.row_count for r in feed.run(spark, argv).collect()} == expected
    assert spark.catalog.currentDatabase() == before
    for name in expected:
        assert all(f.endswith(f".{raw_format}") for f in spark.table(f"{namespace}.{name}").inputFiles()), name


def test_failed_check_keeps_published_tables(spark, scratch_dir):
    first = guarded_refresh(spark, _raw(spark, "a", "b"), scratch_dir, at("11:00:00")).collect()
    assert all(r.passed and r.published for r in first) and len(first) == 5
    lost = {r.check_name: r for r in guarded_refresh(spark, _raw(spark, "c"), scratch_dir, at("12:00:00")).collect()}
    assert not lost["no_lost_ticks"].passed and not lost["unique_ids"].published
    assert (lost["no_lost_ticks"].expected, lost["no_lost_ticks"].actual) == (2, 1)
    assert {r.event_id for r in published(spark, scratch_dir)[CLEAN_TABLE].collect()} == {"a", "b"}
    guarded_refresh(spark, _raw(spark, "a", "b", "c"), scratch_dir, at("13:00:00"))
    assert published(spark, scratch_dir)[CLEAN_TABLE].count() == 3


def test_batch_run_again_leaves_its_files(spark, scratch_dir):
    rows = spark.range(3)
    write_once(rows, scratch_dir, "batch-0")
    before = set(spark.read.parquet(f"{scratch_dir}/batch-0").inputFiles())
    write_once(rows, scratch_dir, "batch-0")
    assert set(spark.read.option("recursiveFileLookup", "true").parquet(scratch_dir).inputFiles()) == before


def test_restart_after_failed_batch_loses_and_repeats_nothing(spark, scratch_dir, monkeypatch):
    feed_dir, clean, kpis = (f"{scratch_dir}/{n}" for n in ("feed", "clean", "kpis"))
    write_raw = lambda name, *ids: _raw(spark, *ids).coalesce(1).write.parquet(f"{feed_dir}/{name}")

    def run():
        raw = spark.readStream.schema(RAW_SCHEMA).option("recursiveFileLookup", "true").parquet(feed_dir)
        continuous.stream_clean_ticks(raw, clean, f"{scratch_dir}/ckpt-clean")
        continuous.stream_symbol_kpis(continuous.clean_stream(spark, clean), kpis, f"{scratch_dir}/ckpt-kpis")

    write_raw("1", "a", "b")
    run()
    write_raw("2", "b", "c")

    def stops_after_write(*args):
        write_once(*args)
        raise RuntimeError("stopped after the write")

    with monkeypatch.context() as patch:
        patch.setattr(continuous, "write_once", stops_after_write)
        with pytest.raises(Exception, match="stopped after the write"):
            run()
    run()
    assert sorted(r.event_id for r in continuous.read_clean_table(spark, clean).collect()) == ["a", "b", "c"]
    assert [r.trade_count for r in continuous.read_kpi_table(spark, kpis).collect()] == [3]
    assert spark.read.option("recursiveFileLookup", "true").parquet(kpis).agg(F.count("*")).first()[0] == 2
