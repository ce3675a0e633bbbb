"""A raw table that lists its batches shows each batch once, whatever failed before."""

import json
import os

import pytest
from edge_rows import at
from pyspark.errors import StreamingQueryException
from tidemark import feed
from tidemark.plans.maintenance import compact_raw_table
from tidemark.schemas import CLEAN_TABLE, RAW_SCHEMA, RAW_TABLE
from tidemark.sources.tables import current_namespace_kept, ensure_namespace
from tidemark.streaming import batch_table, ingest


def land(spark, folder, *texts):
    rows = [(None, None, None, at("10:00:00"), None, text, at("10:00:00"), "files") for text in texts]
    spark.createDataFrame(rows, RAW_SCHEMA).coalesce(1).write.parquet(folder)


def feed_of(spark, folder):
    return spark.readStream.schema(RAW_SCHEMA).option("recursiveFileLookup", "true").parquet(folder)


@pytest.fixture()
def table(spark, scratch_dir):
    namespace = "batches_" + scratch_dir.rsplit("-", 1)[-1].lower()
    with current_namespace_kept(spark):
        ensure_namespace(spark, namespace, scratch_dir)
        yield batch_table.register_batch_table(spark, namespace, f"{scratch_dir}/raw")


def texts(spark, name):
    return sorted(r.raw_json for r in batch_table.read_batch_table(spark, name).collect())


@pytest.mark.parametrize("committed", [False, True])
def test_a_batch_that_failed_is_landed_once(spark, scratch_dir, table, monkeypatch, committed):
    source, checkpoint = f"{scratch_dir}/feed", f"{scratch_dir}/checkpoint"
    land(spark, f"{source}/1", "a", "b")

    def stopped(rows, name, batch, format):
        if committed:
            batch_table.add_batch(rows, name, batch, format)
        else:
            rows.write.parquet(f"{scratch_dir}/raw/{batch}-halfway")
        raise RuntimeError("stopped for the test")

    with monkeypatch.context() as patch:
        patch.setattr(ingest, "add_batch", stopped)
        with pytest.raises(StreamingQueryException):
            ingest.append_available(feed_of(spark, source), f"batches:{table}", checkpoint, "files")
    assert texts(spark, table) == (["a", "b"] if committed else [])
    for _ in range(2):
        ingest.append_available(feed_of(spark, source), f"batches:{table}", checkpoint, "files")
        assert texts(spark, table) == ["a", "b"]
    land(spark, f"{source}/2", "c")
    ingest.append_available(feed_of(spark, source), f"batches:{table}", checkpoint, "files")
    assert texts(spark, table) == ["a", "b", "c"]


def test_a_batch_is_added_once_by_name(spark, table):
    rows = spark.createDataFrame([(None, None, None, None, None, "x", None, "files")], RAW_SCHEMA)
    assert batch_table.add_batch(rows, table, "load-1")
    assert not batch_table.add_batch(rows, table, "load-1")
    assert batch_table.add_batch(rows.limit(0), table, "load-2")
    assert texts(spark, table) == ["x"]
    with pytest.raises(ValueError):
        compact_raw_table(spark, table, "unused")


def test_a_new_checkpoint_lands_its_first_batch(spark, scratch_dir):
    for n, text in enumerate("ab"):
        land(spark, f"{scratch_dir}/feed{n}", text)
        ingest.append_available(feed_of(spark, f"{scratch_dir}/feed{n}"), f"{scratch_dir}/raw", f"{scratch_dir}/checkpoint{n}", "files")
    assert sorted(r.raw_json for r in ingest.read_raw_table(spark, f"{scratch_dir}/raw").collect()) == ["a", "b"]


def test_command_with_listed_batches(spark, scratch_dir):
    # Made-up tick for the test.
    tick = {"event_id": "1", "symbol": "AAPL", "event_time": "2024-01-01T10:00:00Z", "price": 100, "volume": 10}
    landing = f"{scratch_dir}/landing"
    os.makedirs(landing)
    with open(f"{landing}/a.jsonl", "w") as handle:
        handle.write(json.dumps(tick) + "\n")
    namespace = "listed_" + scratch_dir.rsplit("-", 1)[-1].lower()
    command = ["files", "--landing", landing, "--root", f"{scratch_dir}/root", "--namespace", namespace, "--list-batches"]
    for _ in range(2):
        counts = {r.table_name: r.row_count for r in feed.run(spark, command).collect()}
        assert counts[RAW_TABLE] == counts[CLEAN_TABLE] == 1, counts
