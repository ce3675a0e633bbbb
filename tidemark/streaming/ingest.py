"""Incremental ingest into the raw table with Structured Streaming.

The raw table is a folder of Parquet files that several writers append to:
the file stream, the broker stream and one-off loads. Each micro-batch is
written through ``foreachBatch`` into its own subfolder named after the stream
and the batch id. If a batch is re-run after a failure, it finds its folder in
place, so every batch lands exactly once; the checkpoint records which
batches are done and which input (files, offsets) they covered. That needs a
store that can move a folder in one step; ``batch_table`` serves the others.

Runs use ``trigger(availableNow=True)``: process everything that has arrived,
then stop. Rerunning with the same checkpoint lands only new input.
"""

from __future__ import annotations

import json
import uuid
from datetime import datetime

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from tidemark.schemas import DEFAULT_TOPIC, RAW_SCHEMA, RAW_TABLE
from tidemark.sources.files import file_envelope, read_landing_files
from tidemark.sources.kafka import kafka_envelope, read_kafka, subscribed
from tidemark.sources.tables import join, qualified, settings_kept, write_once
from tidemark.streaming.batch_table import add_batch

# A landing folder holds very many small files. Spark looks up each new one by
# itself, by default in a task of its own, and counts it as 4 MB when it deals
# files to tasks, so that a task would read, and write, only a handful.
MANY_SMALL_FILES = {
    "spark.sql.sources.parallelPartitionDiscovery.parallelism": "200",
    "spark.sql.files.openCostInBytes": "64k",
}


def read_raw_table(spark: SparkSession, path: str, format: str = "parquet") -> DataFrame:
    """All rows of a raw table folder, whatever stream or load wrote them."""
    if format == "delta":
        return spark.read.format(format).load(path)
    return spark.read.format(format).schema(RAW_SCHEMA).option("recursiveFileLookup", "true").load(path)


def register_raw_table(spark: SparkSession, namespace: str, path: str, format: str = "parquet") -> str:
    """Names the raw table folder in the catalog and returns the table name."""
    name = qualified(namespace, RAW_TABLE)
    columns = ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in RAW_SCHEMA.fields)
    options = "" if format == "delta" else "OPTIONS (recursiveFileLookup 'true') "
    spark.sql(
        f"CREATE TABLE IF NOT EXISTS {name} ({columns}) USING {format} "
        f"{options}LOCATION '{path}'"
    )
    return name


def append_rows(rows: DataFrame, path: str, label: str = "load") -> str:
    """Appends a batch of raw rows as a new subfolder; returns its path."""
    target = join(path, f"{label}-{uuid.uuid4().hex}")
    rows.select(*RAW_SCHEMA.fieldNames()).write.mode("errorifexists").parquet(target)
    return target


def raw_target(spark: SparkSession, path_or_table: str) -> str:
    """The folder to append to: a path as given, or a catalog table's current
    location (``table:<name>``), looked up at the time of the append so that
    a table moved by compaction keeps receiving new batches."""
    if path_or_table.startswith("table:"):
        from tidemark.plans.maintenance import table_location

        return table_location(spark, path_or_table[len("table:") :])
    return path_or_table


def stream_id(spark: SparkSession, checkpoint: str) -> str:
    """The id that Spark gave the stream when it made the checkpoint. A new
    checkpoint numbers its batches from 0 again, under another id."""
    return json.loads(spark.read.text(join(checkpoint, "metadata")).first()[0])["id"]


def append_available(stream: DataFrame, path: str, checkpoint: str, label: str, format: str = "parquet") -> StreamingQuery:
    """Appends everything available on ``stream`` to the raw table folder
    (or ``table:<name>``, or ``batches:<name>`` for a table that lists its
    batches), then stops. Blocks until the run is complete and re-raises its error.

    A Delta table is appended to in transactions that carry the batch's number,
    so that a batch run again is ignored. Other formats get a subfolder a batch."""

    def write_batch(batch: DataFrame, batch_id: int) -> None:
        stream = stream_id(batch.sparkSession, checkpoint)
        name = f"{label}-{stream}-{batch_id:012d}"
        if path.startswith("batches:"):
            add_batch(batch, path.removeprefix("batches:"), name, format)
            return
        target = raw_target(batch.sparkSession, path)
        rows = batch.select(*RAW_SCHEMA.fieldNames())
        if format == "delta":
            once = {"txnAppId": stream, "txnVersion": str(batch_id)}
            rows.write.format(format).options(**once).mode("append").save(target)
        else:
            write_once(rows, target, name, format)

    # The source reads these settings from the caller's session all through the run.
    with settings_kept(stream.sparkSession, MANY_SMALL_FILES):
        query = (
            stream.writeStream.queryName(f"ingest_{label}_{uuid.uuid4().hex[:8]}")
            .foreachBatch(write_batch)
            .option("checkpointLocation", checkpoint)
            .trigger(availableNow=True)
            .start()
        )
        query.awaitTermination()
    return query


def ingest_files(
    spark: SparkSession,
    landing: str,
    path: str,
    checkpoint: str,
    now: datetime | Column | None = None,
    max_files_per_trigger: int | None = None,
    max_file_age: str | None = None,
    format: str = "parquet",
) -> StreamingQuery:
    """Lands every non-blank line of files new under ``landing``.

    ``ingestion_time`` is ``now`` when given, else the micro-batch time; with
    the default trigger a run is one micro-batch, so one value per run."""
    lines = read_landing_files(spark, landing, max_files_per_trigger, max_file_age)
    return append_available(file_envelope(lines, now), path, checkpoint, "files", format)


def ingest_records(
    records: DataFrame,
    path: str,
    checkpoint: str,
    topic: str = DEFAULT_TOPIC,
    now: datetime | Column | None = None,
    format: str = "parquet",
) -> StreamingQuery:
    """Lands broker records of ``topic`` from any streaming record source."""
    return append_available(kafka_envelope(subscribed(records, topic), now), path, checkpoint, "kafka", format)


def ingest_kafka(
    spark: SparkSession,
    servers: str,
    path: str,
    checkpoint: str,
    topic: str = DEFAULT_TOPIC,
    user: str | None = None,
    password: str | None = None,
    now: datetime | Column | None = None,
    max_offsets_per_trigger: int | None = None,
    **security: str,
) -> StreamingQuery:
    """Lands the topic from its earliest offsets (first run) or from the
    checkpoint's offsets (later runs)."""
    records = read_kafka(spark, servers, topic, user, password, max_offsets_per_trigger, **security)
    return ingest_records(records, path, checkpoint, topic, now)
