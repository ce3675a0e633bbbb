"""Intermediate tables of multi-step jobs, and helpers for Arrow functions."""

from __future__ import annotations

from collections.abc import Callable, Iterable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tidemark.sources.tables import join, new_workspace

BATCH_BYTES = "spark.sql.execution.arrow.maxBytesPerBatch"


def written(df: DataFrame, name: str) -> DataFrame:
    """Writes ``df`` once to the shared folder and reads it back.

    Later steps then start from files that every executor can reach, so a lost
    executor costs its own tasks only and nothing upstream is computed twice.
    """
    spark = df.sparkSession
    path = join(new_workspace(spark, name), "table")
    df.write.parquet(path)
    return spark.read.schema(df.schema).parquet(path)


def broadcast_if_small(table: DataFrame, rows: int = 2_000_000) -> DataFrame:
    """Marks a written table of a few numbers a row for a broadcast join if it
    has at most ``rows`` rows; a larger one is joined by a shuffle. A join with
    texts then doesn't move the texts as long as the other side is small."""
    return F.broadcast(table) if table.count() <= rows else table


def map_texts(texts: DataFrame, function: Callable, schema: str) -> DataFrame:
    """``mapInArrow`` for rows that hold texts.

    Batches are limited by bytes for the rest of the session, unless the session
    sets a limit of its own: 10,000 rows, Spark's usual limit, can be a gigabyte.
    """
    conf = texts.sparkSession.conf
    if conf.get(BATCH_BYTES, None) is None:
        conf.set(BATCH_BYTES, str(8 << 20))
    return texts.mapInArrow(function, schema)


def small_batches(batches: Iterable[pa.RecordBatch], rows: int = 512) -> Iterator[pa.RecordBatch]:
    """Cuts Arrow batches into short ones, which bounds the Python objects alive at once."""
    for batch in batches:
        for start in range(0, batch.num_rows, rows):
            yield batch.slice(start, rows)


def sized_batches(batches: Iterable[pa.RecordBatch], name: str = "text", size: int = 4 << 20) -> Iterator[pa.RecordBatch]:
    """Cuts Arrow batches into runs of rows whose texts take about ``size`` bytes
    together, or one row if a single text is longer. Empty batches are left out."""
    for batch in batches:
        if batch.num_rows:
            ends = np.cumsum(pc.fill_null(pc.binary_length(batch.column(name)), 0).to_numpy(zero_copy_only=False).astype(np.int64))
            start = 0
            while start < batch.num_rows:
                before = ends[start - 1] if start else 0
                stop = max(start + 1, int(np.searchsorted(ends, before + size, "right")))
                yield batch.slice(start, stop - start)
                start = stop


def column(batch: pa.RecordBatch, name: str) -> list:
    return batch.column(name).to_pylist()


def id_type(docs: DataFrame, doc_id: str = "doc_id") -> str:
    return docs.schema[doc_id].dataType.simpleString()
