"""Continuous versions of the clean, KPI and alert tables.

``stream_clean_ticks`` deduplicates event ids across all micro-batches with
no time bound. The kept copy of every id is operator state of a streaming
aggregate, kept in the checkpoint's state store and partitioned by event id,
so it is spread over the cluster and survives restarts. Within one
micro-batch the copies of an id are ranked as the batch cleaning ranks them;
a copy from an earlier micro-batch always wins.

``stream_symbol_kpis`` keeps every (minute, symbol) window open: a late tick
updates its window whenever it arrives. Each micro-batch appends the windows it
changed, and readers take the latest version of each window.

``stream_anomaly_alerts`` checks each clean tick once, as it arrives.

The watermark variants trade completeness for bounded state: windows are
emitted once, after the event-time watermark passes them, and ids are
remembered only within the watermark horizon.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from tidemark.operators.anomalies import alerts
from tidemark.operators.clean import enrich, ranked_copy, typed_with_payload, valid_ticks
from tidemark.operators.kpis import symbol_kpis
from tidemark.schemas import (
    ANOMALY_COLUMNS,
    DELAY_THRESHOLD_SECONDS,
    KPI_COLUMNS,
    KPI_WIDTH,
    SILVER_COLUMNS,
    SPREAD_RATIO_THRESHOLD,
    VOLUME_SPIKE_THRESHOLD,
)
from tidemark.sources.tables import write_once


def first_copies(raw_stream: DataFrame) -> DataFrame:
    """Streaming state per event id: the copy to keep and when the id was
    last touched.

    Copies are ordered by arrival, then as in the clean table, where arrival is
    the micro-batch time (``current_timestamp()`` is fixed for a micro-batch and
    increases from one to the next), so ``min`` keeps the first micro-batch's
    best copy for good. The aggregate runs in the JVM, and its state, which holds
    each column once, is partitioned by event id."""
    typed = valid_ticks(typed_with_payload(raw_stream)).withColumn("_arrival", F.current_timestamp())
    copy = ranked_copy(typed.columns, first=["_arrival"])
    return typed.groupBy("event_id").agg(F.min(copy).alias("kept"), F.max("_arrival").alias("_touched"))


def new_clean_rows(updated: DataFrame) -> DataFrame:
    """From one micro-batch of updated state rows, the ids first seen in that
    micro-batch, as clean-table rows stamped with the micro-batch time. An
    id touched again later keeps its earlier copy and is not repeated."""
    fresh = updated.filter(F.col("kept._arrival") == F.col("_touched")).select("event_id", "kept.*")
    return enrich(fresh, F.col("_arrival")).select(*SILVER_COLUMNS)


def _run(query_writer, checkpoint: str) -> StreamingQuery:
    query = query_writer.option("checkpointLocation", checkpoint).trigger(availableNow=True).start()
    query.awaitTermination()
    return query


def stream_clean_ticks(raw_stream: DataFrame, clean_path: str, checkpoint: str) -> StreamingQuery:
    """Appends the ids each micro-batch sees for the first time to the clean
    table folder. Each micro-batch has its own subfolder, which appears whole and
    stays as it is if the batch is run again, so a restart neither repeats nor
    loses ids, here or in a stream that reads the table."""

    def write_batch(updated: DataFrame, batch_id: int) -> None:
        write_once(new_clean_rows(updated), clean_path, f"batch-{batch_id:012d}")

    state = first_copies(raw_stream)
    return _run(state.writeStream.outputMode("update").foreachBatch(write_batch), checkpoint)


def read_clean_table(spark: SparkSession, clean_path: str) -> DataFrame:
    return spark.read.option("recursiveFileLookup", "true").parquet(clean_path)


def clean_stream(spark: SparkSession, clean_path: str) -> DataFrame:
    """The continuous clean table read back as a stream of new rows."""
    schema = read_clean_table(spark, clean_path).schema
    return spark.readStream.schema(schema).option("recursiveFileLookup", "true").parquet(clean_path)


def stream_anomaly_alerts(
    clean_stream: DataFrame,
    anomaly_path: str,
    checkpoint: str,
    volume_threshold: float = VOLUME_SPIKE_THRESHOLD,
    spread_threshold: float = SPREAD_RATIO_THRESHOLD,
    delay_threshold: float = DELAY_THRESHOLD_SECONDS,
) -> StreamingQuery:
    """Appends the alerts of each newly arrived clean tick."""
    found = alerts(clean_stream, volume_threshold, spread_threshold, delay_threshold)
    rows = found.withColumn("gold_processed_time", F.current_timestamp()).select(*ANOMALY_COLUMNS)
    return _run(rows.writeStream.format("parquet").option("path", anomaly_path).outputMode("append"), checkpoint)


def stream_symbol_kpis(
    clean_stream: DataFrame, kpi_path: str, checkpoint: str, width: str = KPI_WIDTH
) -> StreamingQuery:
    """Keeps the per-minute KPI table current; windows stay open for late ticks.

    Each micro-batch appends the windows it changed, whole, and rewrites nothing.
    ``read_kpi_table`` takes the latest version of each."""

    def write_batch(changed: DataFrame, batch_id: int) -> None:
        write_once(changed.withColumn("version", F.lit(batch_id).cast("bigint")), kpi_path, f"batch-{batch_id:012d}")

    kpis = symbol_kpis(clean_stream, width, F.current_timestamp())
    return _run(kpis.writeStream.outputMode("update").foreachBatch(write_batch), checkpoint)


def read_kpi_table(spark: SparkSession, kpi_path: str) -> DataFrame:
    """The latest version of every (window, symbol) of a continuous KPI table."""
    versions = spark.read.option("recursiveFileLookup", "true").parquet(kpi_path)
    latest = F.max_by(F.struct(*KPI_COLUMNS), "version").alias("latest")
    return versions.groupBy("window_start", "symbol").agg(latest).select("latest.*")


def stream_kpis_with_watermark(
    clean_stream: DataFrame,
    kpi_path: str,
    checkpoint: str,
    width: str = KPI_WIDTH,
    allowed_lateness: str = "10 minutes",
) -> StreamingQuery:
    """Per-minute KPIs emitted once per window after the watermark passes
    its end; ticks arriving later than ``allowed_lateness`` are dropped and
    finished windows leave the state store."""
    late_bounded = clean_stream.withWatermark("event_time", allowed_lateness)
    rows = symbol_kpis(late_bounded, width, F.current_timestamp())
    return _run(rows.writeStream.format("parquet").option("path", kpi_path).outputMode("append"), checkpoint)


def stream_dedup_within_watermark(
    raw_stream: DataFrame, clean_path: str, checkpoint: str, horizon: str = "1 hour"
) -> StreamingQuery:
    """Clean ticks that remember event ids only for ``horizon`` of event
    time: a copy arriving later than that after its first copy is emitted
    again, in exchange for state that stays bounded."""
    typed = valid_ticks(typed_with_payload(raw_stream))
    deduped = typed.withWatermark("event_time", horizon).dropDuplicatesWithinWatermark(["event_id"])
    rows = enrich(deduped, F.current_timestamp()).select(*SILVER_COLUMNS)
    return _run(rows.writeStream.format("parquet").option("path", clean_path).outputMode("append"), checkpoint)
