"""Exports, broker records and incremental file ingest."""

import json
import os
import time

import pytest
from pyspark.sql import functions as F

from edge_rows import NOW
from tidemark.schemas import KAFKA_RECORD_SCHEMA
from tidemark.sources.tables import settings_kept
from tidemark.streaming.ingest import ingest_files, ingest_records, read_raw_table


def _land(folder, name, lines):
    os.makedirs(folder, exist_ok=True)
    with open(os.path.join(folder, name), "w") as handle:
        handle.write("".join(line + "\n" for line in lines))


def test_incremental_file_ingest(spark, scratch_dir):
    landing, table, checkpoint = f"{scratch_dir}/landing", f"{scratch_dir}/raw", f"{scratch_dir}/ckpt"
    _land(landing, "a.jsonl", ['{"symbol":"AAPL","event_id":"1"}', "{bad", "   "])
    ingest_files(spark, landing, table, checkpoint)
    raw = read_raw_table(spark, table)
    assert raw.count() == 2
    assert sorted((r.message_key or "") for r in raw.collect()) == ["", "AAPL"]
    ingest_files(spark, landing, table, checkpoint)
    assert read_raw_table(spark, table).count() == 2
    time.sleep(1.1)
    _land(landing, "b.jsonl", ['{"symbol":"MSFT","event_id":"2"}'])
    ingest_files(spark, landing, table, checkpoint)
    raw = read_raw_table(spark, table)
    assert raw.count() == 3
    assert raw.select("ingestion_time").distinct().count() == 2
    with open(os.path.join(landing, "b.jsonl"), "a") as handle:
        handle.write('{"symbol":"MSFT","event_id":"3"}\n')
    ingest_files(spark, landing, table, checkpoint)
    assert read_raw_table(spark, table).count() == 3


def test_many_small_files_take_few_tasks(spark, scratch_dir):
    """Neither finding the new files nor reading them takes a task for each file,
    and the session keeps its own settings."""
    landing, open_cost = f"{scratch_dir}/landing", spark.conf.get("spark.sql.files.openCostInBytes")
    for i in range(240):
        _land(landing, f"{i}.jsonl", [f'{{"symbol":"AAPL","event_id":"{i}"}}'])
    with settings_kept(spark, {"spark.sql.files.maxPartitionBytes": "4m"}):
        query = ingest_files(spark, landing, f"{scratch_dir}/raw", f"{scratch_dir}/checkpoint")
    tracker = spark.sparkContext.statusTracker()
    stages = {s for job in tracker.getJobIdsForGroup(str(query.runId)) for s in tracker.getJobInfo(job).stageIds}
    tasks = sorted(tracker.getStageInfo(s).numTasks for s in stages)
    assert tasks[-1] == 200 and sum(tasks[:-1]) < 120
    assert read_raw_table(spark, f"{scratch_dir}/raw").count() == 240
    assert spark.conf.get("spark.sql.files.openCostInBytes") == open_cost


def test_record_ingest_lands_each_offset_once(spark, scratch_dir):
    broker, table, checkpoint = f"{scratch_dir}/broker", f"{scratch_dir}/raw", f"{scratch_dir}/ckpt"
    first = [(b"A", b"{}", "tick_feed", 0, i, NOW) for i in range(5)] + [(b"A", b"{}", "tick_feed_audit", 0, 0, NOW)]
    spark.createDataFrame(first, KAFKA_RECORD_SCHEMA).write.parquet(f"{broker}/one")
    stream = lambda: spark.readStream.schema(KAFKA_RECORD_SCHEMA).option("recursiveFileLookup", "true").parquet(broker)
    ingest_records(stream(), table, checkpoint)
    second = [(b"A", b"{}", "tick_feed", 0, i, NOW) for i in range(5, 8)]
    spark.createDataFrame(second, KAFKA_RECORD_SCHEMA).write.parquet(f"{broker}/two")
    ingest_records(stream(), table, checkpoint)
    ingest_records(stream(), table, checkpoint)
    raw = read_raw_table(spark, table)
    assert sorted(r.offset for r in raw.collect()) == list(range(8))
    assert raw.filter(F.col("topic") != "tick_feed").count() == 0
