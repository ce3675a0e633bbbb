"""Continuous clean table: first micro-batch wins, clean order within a
micro-batch, no repeats after a restart; continuous KPIs equal batch KPIs."""

import json
import time

from pyspark.sql import functions as F

from edge_rows import at
from tidemark.operators import kpis
from tidemark.schemas import RAW_SCHEMA
from tidemark.streaming import continuous


def _message(event_id, producer_time, hint, price=100):
    # Made-up tick for the test.
    return json.dumps({
        "event_id": event_id, "symbol": "AAPL", "event_time": "2024-01-01T10:00:00Z", "price": price,
        "volume": 10, "bid": 99, "ask": 101, "producer_time": f"2024-01-01T{producer_time}Z", "anomaly_hint": hint,
    })


def _land(spark, folder, rows):
    data = [(None, None, None, at(ingested), None, text, at(ingested), "files") for text, ingested in rows]
    spark.createDataFrame(data, RAW_SCHEMA).coalesce(1).write.parquet(folder)
    time.sleep(1.1)


def _stream(spark, folder):
    return spark.readStream.schema(RAW_SCHEMA).option("recursiveFileLookup", "true").option("maxFilesPerTrigger", "1").parquet(folder)


def test_first_micro_batch_wins(spark, scratch_dir):
    feed, table, ckpt = f"{scratch_dir}/feed", f"{scratch_dir}/clean", f"{scratch_dir}/ckpt"
    _land(spark, f"{feed}/1", [
        (_message("x", "10:00:05", "normal"), "10:00:06"),
        (_message("y", "10:00:02", "price_jump", 101), "10:00:06"),
        (_message("y", "10:00:03", "duplicate_event", 101), "10:00:06"),
    ])
    _land(spark, f"{feed}/2", [
        (_message("x", "10:00:01", "duplicate_event"), "10:00:08"),
        (_message("z", "10:00:07", "normal"), "10:00:08"),
    ])
    continuous.stream_clean_ticks(_stream(spark, feed), table, ckpt)
    rows = {r.event_id: r for r in continuous.read_clean_table(spark, table).collect()}
    assert sorted(rows) == ["x", "y", "z"]
    assert rows["x"].anomaly_hint == "normal"
    assert rows["y"].anomaly_hint == "price_jump"
    _land(spark, f"{feed}/3", [(_message("z", "10:00:00", "duplicate_event"), "10:00:09")])
    continuous.stream_clean_ticks(_stream(spark, feed), table, ckpt)
    again = continuous.read_clean_table(spark, table)
    assert again.count() == 3
    assert again.filter(F.col("event_id") == "z").first().anomaly_hint == "normal"


def test_continuous_kpis_equal_batch_kpis(spark, scratch_dir):
    feed, table, ckpt = f"{scratch_dir}/feed", f"{scratch_dir}/clean", f"{scratch_dir}/ckpt"
    _land(spark, f"{feed}/1", [(_message("a", "10:00:01", "normal", 100), "10:00:02")])
    _land(spark, f"{feed}/2", [(_message("b", "10:00:03", "normal", 104), "10:00:04")])
    continuous.stream_clean_ticks(_stream(spark, feed), table, ckpt)
    kpi_path = f"{scratch_dir}/kpis"
    continuous.stream_symbol_kpis(
        spark.readStream.schema(continuous.read_clean_table(spark, table).schema)
        .option("recursiveFileLookup", "true").option("maxFilesPerTrigger", "1").parquet(table),
        kpi_path,
        f"{scratch_dir}/kpi_ckpt",
    )
    streamed = continuous.read_kpi_table(spark, kpi_path).drop("gold_processed_time")
    batch = kpis.symbol_kpis(continuous.read_clean_table(spark, table)).drop("gold_processed_time")
    assert streamed.exceptAll(batch).count() == 0 and batch.exceptAll(streamed).count() == 0
    assert streamed.first().trade_count == 2


def _timed(event_id, hhmmss, price=100):
    # Made-up tick for the test.
    return json.dumps({
        "event_id": event_id, "symbol": "AAPL", "event_time": f"2024-01-01T{hhmmss}Z", "price": price,
        "volume": 10, "producer_time": f"2024-01-01T{hhmmss}Z", "anomaly_hint": "normal",
    })


def test_watermarked_kpis_emit_once_and_drop_late_ticks(spark, scratch_dir):
    feed = f"{scratch_dir}/feed"
    _land(spark, f"{feed}/1", [(_timed("a", "10:00:10"), "10:00:11"), (_timed("b", "10:00:20", 102), "10:00:21")])
    _land(spark, f"{feed}/2", [(_timed("c", "10:30:00"), "10:30:01")])
    _land(spark, f"{feed}/3", [(_timed("d", "10:30:05"), "10:30:06")])
    _land(spark, f"{feed}/4", [(_timed("late", "10:00:30", 500), "10:40:00")])
    _land(spark, f"{feed}/5", [(_timed("e", "10:50:00"), "10:50:01")])
    clean_path = f"{scratch_dir}/clean"
    continuous.stream_clean_ticks(_stream(spark, feed), clean_path, f"{scratch_dir}/ckpt")
    kpi_path = f"{scratch_dir}/kpis"
    clean_rows = (
        spark.readStream.schema(continuous.read_clean_table(spark, clean_path).schema)
        .option("recursiveFileLookup", "true").option("maxFilesPerTrigger", "1").parquet(clean_path)
    )
    continuous.stream_kpis_with_watermark(clean_rows, kpi_path, f"{scratch_dir}/kpi_ckpt")
    rows = spark.read.parquet(kpi_path).filter(F.col("window_start") == F.lit(at("10:00:00"))).collect()
    assert len(rows) == 1
    assert (rows[0].trade_count, rows[0].max_price) == (2, 102.0)


def test_bounded_dedup_drops_copies_within_horizon(spark, scratch_dir):
    feed = f"{scratch_dir}/feed"
    _land(spark, f"{feed}/1", [(_timed("a", "10:00:10"), "10:00:11")])
    _land(spark, f"{feed}/2", [(_timed("a", "10:00:10"), "10:00:40"), (_timed("b", "10:05:00"), "10:05:01")])
    clean_path = f"{scratch_dir}/clean"
    continuous.stream_dedup_within_watermark(_stream(spark, feed), clean_path, f"{scratch_dir}/ckpt")
    ids = sorted(r.event_id for r in spark.read.parquet(clean_path).collect())
    assert ids == ["a", "b"]
