"""Hard negatives: rows of another label that score just below an anchor's positives.

Candidates are stored as Parquet blocks of neighbouring vectors, in the order in
which a Hilbert curve through their leading dimensions visits them. Each block
keeps its smallest and largest value per dimension. By interval arithmetic these
bound every inner product of an anchor with the block's vectors, so a search for
scores within a window only reads the blocks whose bounds meet it. The scores of
an anchor's positives set the windows for its negatives.

Wide bounds cost time, never results. They are narrow where vectors cluster and
wide where many dimensions are independent.
"""

from __future__ import annotations

import uuid
from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tidemark.llm.stages import written

CURVE_DIMENSIONS, CURVE_BITS = 12, 5
BLOCK = ["block", "size", "low", "high", "ids", "labels", "vectors"]
WINDOW = ["anchor", "label", "positive", "least", "most"]


def hilbert_keys(points: np.ndarray, bits: int) -> np.ndarray:
    """The place of each point (a row of integers of ``bits`` bits) on the
    Hilbert curve through all of them. Dimensions times bits stay below 64."""
    axes = points.astype(np.int64).T.copy()
    for level in range(bits - 1, 0, -1):
        lower = (1 << level) - 1
        for axis in axes:  # undo the turns and reflections of the enclosing cells
            upper = (axis >> level & 1).astype(bool)
            swap = np.where(upper, 0, (axes[0] ^ axis) & lower)
            axes[0] = np.where(upper, axes[0] ^ lower, axes[0] ^ swap)
            axis ^= swap
    axes = np.bitwise_xor.accumulate(axes, axis=0)
    turned = np.zeros_like(axes[0])
    for level in range(bits - 1, 0, -1):
        turned ^= np.where(axes[-1] >> level & 1, (1 << level) - 1, 0)
    axes ^= turned
    keys = np.zeros(axes.shape[1], np.int64)
    for level in range(bits - 1, -1, -1):
        for axis in axes:
            keys = keys << 1 | (axis >> level & 1)
    return keys


def score_bounds(anchors: np.ndarray, low: np.ndarray, high: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The least and the greatest inner product that each anchor can have with
    vectors between ``low`` and ``high``; one row per anchor, one column per block."""
    up, down = np.maximum(anchors, 0), np.minimum(anchors, 0)
    return up @ low.T + down @ high.T, up @ high.T + down @ low.T


def best_in_windows(
    scores: np.ndarray, allowed: np.ndarray, ids: np.ndarray, k: int
) -> tuple[np.ndarray, np.ndarray]:
    """Row and column of the ``k`` highest allowed scores of each row, ties to smaller ids."""
    if scores.shape[1] > k:
        held = np.where(allowed, scores, -np.inf)
        allowed = allowed & (held >= np.partition(held, -k, axis=1)[:, [-k]])
    row, col = np.nonzero(allowed)
    order = np.lexsort([ids[col], -scores[row, col], row])
    row, col = row[order], col[order]
    best = np.arange(len(row)) - np.searchsorted(row, row) < k
    return row[best], col[best]


def mine_hard_negatives(
    vectors: DataFrame,
    is_anchor: Column,
    k: int = 5,
    percent: int = 80,
    vec_id: str = "vec_id",
    embedding: str = "embedding",
    label: str = "label",
    block_vectors: int = 2048,
    group_anchors: int = 256,
) -> DataFrame:
    """``anchor_id, positive_id, rank, negative_id, positive_score, negative_score``.

    Components count as 256 times their value, rounded down; scores are inner
    products. An anchor's positives are its ``k`` highest-scoring other rows of
    the same label. Each gets the ``k`` highest-scoring rows of other labels
    that score no more than it and at least ``percent`` of it. Ties go to
    smaller ids. Rows take no part if id, label, vector or a component is NULL,
    if a component isn't finite or the vector is empty; vectors only meet those
    of their length. An anchor without positives, a positive without negatives
    and an empty table give no rows. Raises ValueError where components are so
    large that scores could be inexact (beyond 2^46).
    """
    finite = F.forall(embedding, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    usable = vectors.select(
        F.col(vec_id).cast("long").alias("id"),
        F.col(label).cast("long").alias("label"),
        F.when(finite, F.transform(embedding, lambda x: F.floor(256 * x.cast("double")).cast("double"))).alias("vector"),
        is_anchor.alias("is_anchor"),
    ).filter("id is not null and label is not null and size(vector) > 0")
    squares = F.aggregate("vector", F.lit(0.0), lambda total, x: total + x * x)
    n, n_anchors, largest, longest = usable.agg(
        F.count("*"), F.count_if("is_anchor"), F.max(F.array_max(F.transform("vector", F.abs))), F.max(squares)
    ).first()
    if (longest or 0) >= 2**46:
        raise ValueError("components are too large for exact scores")
    blocks = _store_blocks(usable, largest or 1.0, n // block_vectors, block_vectors)
    groups = n_anchors // group_anchors + 1
    anchors = usable.filter("is_anchor").select(F.col("id").alias("anchor"), "label", "vector")
    anywhere = anchors.withColumns({"positive": F.lit(0).cast("long"), "least": F.lit(float("-inf")), "most": F.lit(float("inf"))})
    positives = _first(_search(anywhere, blocks, groups, k, True), k, "anchor").select("anchor", F.col("id").alias("positive"), "score")
    windows = anchors.join(written(positives, "hard-negative-positives"), "anchor").withColumns(
        {"least": percent * F.col("score"), "most": F.col("score")}
    )
    return _first(_search(windows.drop("score"), blocks, groups, k, False), k, "anchor", "positive").select(
        F.col("anchor").alias("anchor_id"),
        F.col("positive").alias("positive_id"),
        "rank",
        F.col("id").alias("negative_id"),
        F.col("most").cast("long").alias("positive_score"),
        F.col("score").cast("long").alias("negative_score"),
    )


def _store_blocks(usable: DataFrame, largest: float, blocks: int, block_vectors: int) -> DataFrame:
    """Writes the vectors in curve order, one row per block: its ``low`` and
    ``high`` bounds, and its ids, labels and vectors as plain arrays."""

    def place(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            keys = np.zeros(batch.num_rows, np.int64)
            for rows, vectors in _by_size(batch):
                cells = (vectors[:, :CURVE_DIMENSIONS] / largest + 1) * (1 << (CURVE_BITS - 1))
                keys[rows] = hilbert_keys(np.clip(cells, 0, (1 << CURVE_BITS) - 1), CURVE_BITS)
            yield pa.RecordBatch.from_arrays([*batch.columns, pa.array(keys)], ["id", "label", "vector", "place"])

    def pack(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            ids, labels = batch.column("id").to_numpy(), batch.column("label").to_numpy()
            for rows, vectors in _by_size(batch):
                for start in range(0, len(rows), block_vectors):
                    own, part = rows[start : start + block_vectors], vectors[start : start + block_vectors]
                    row = (uuid.uuid4().hex, part.shape[1], part.min(axis=0), part.max(axis=0), *(a.tobytes() for a in (ids[own], labels[own], part)))
                    yield pa.RecordBatch.from_arrays([pa.array([v]) for v in row], BLOCK)

    placed = usable.select("id", "label", "vector").mapInArrow(place, "id long, label long, vector array<double>, place long")
    ordered = placed.repartitionByRange(blocks // 4 + 1, "place").sortWithinPartitions("place", "id")
    stored = "block string, size long, low array<double>, high array<double>, ids binary, labels binary, vectors binary"
    return written(ordered.mapInArrow(pack, stored), "hard-negative-blocks")


def _search(windows: DataFrame, blocks: DataFrame, groups: int, k: int, same_label: bool) -> DataFrame:
    """The ``k`` best rows of each block for each window, from the blocks whose
    bounds reach into it: ``anchor, positive, most, id, score``."""

    def pack(rows: pa.Table) -> pa.Table:
        size = len(rows["vector"][0])
        own = [rows[c].to_numpy().tobytes() for c in WINDOW]
        return pa.table([pa.array([v]) for v in (uuid.uuid4().hex, size, *own, _matrix(rows["vector"].combine_chunks(), size).tobytes())], ["grp", "size", *WINDOW, "points"])

    def choose(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            needed = []
            for row in batch.to_pylist():
                least, most = (np.frombuffer(row[c]) for c in ("least", "most"))
                low, high = score_bounds(np.frombuffer(row["points"]).reshape(len(least), -1), np.array([row["low"]]), np.array([row["high"]]))
                needed.append(bool(((100 * high[:, 0] >= least) & (low[:, 0] <= most)).any()))
            yield batch.select(["grp", "block"]).filter(pa.array(needed, pa.bool_()))

    def score(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for i in range(batch.num_rows):
                row = batch.slice(i, 1).to_pylist()[0]
                anchor, label, positive = (np.frombuffer(row[c], np.int64) for c in WINDOW[:3])
                least, most = (np.frombuffer(row[c]) for c in WINDOW[3:])
                ids, labels = (np.frombuffer(row[c], np.int64) for c in ("ids", "labels"))
                _, first, back = np.unique(anchor, return_index=True, return_inverse=True)
                points = np.frombuffer(row["points"]).reshape(len(anchor), -1)[first]
                scores = (points @ np.frombuffer(row["vectors"]).reshape(len(ids), -1).T)[back]
                allowed = ((label[:, None] == labels) == same_label) & (anchor[:, None] != ids)
                allowed &= (100 * scores >= least[:, None]) & (scores <= most[:, None])
                at, found = best_in_windows(scores, allowed, ids, k)
                columns = (anchor[at], positive[at], most[at], ids[found], scores[at, found])
                yield pa.RecordBatch.from_arrays([*map(pa.array, columns)], ["anchor", "positive", "most", "id", "score"])

    grouped = windows.groupBy(F.size("vector"), F.pmod(F.xxhash64("anchor"), F.lit(groups))).applyInArrow(
        pack, "grp string, size long, anchor binary, label binary, positive binary, least binary, most binary, points binary"
    )
    grouped = written(grouped, "hard-negative-windows")
    n_blocks = blocks.count() // 64 + 1
    spread = grouped.select("grp", "size", "least", "most", "points", F.explode(F.sequence(F.lit(0), F.lit(n_blocks - 1))).alias("slice"))
    zones = blocks.select("block", "size", "low", "high", F.pmod(F.xxhash64("block"), F.lit(n_blocks)).cast("int").alias("slice"))
    needed = spread.join(zones, ["size", "slice"]).mapInArrow(choose, "grp string, block string")
    read = written(needed, "hard-negative-reads").join(grouped.drop("size"), "grp").join(blocks.drop("size", "low", "high"), "block")
    return read.mapInArrow(score, "anchor long, positive long, most double, id long, score double")


def _first(found: DataFrame, k: int, *keys: str) -> DataFrame:
    rank = F.row_number().over(Window.partitionBy(*keys).orderBy(F.desc("score"), "id"))
    return found.withColumn("rank", rank).filter(F.col("rank") <= k)


def _matrix(vectors: pa.Array, size: int) -> np.ndarray:
    return vectors.flatten().to_numpy(zero_copy_only=False).reshape(-1, size)


def _by_size(batch: pa.RecordBatch) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """The batch's vectors as one matrix for each length, and their rows."""
    vectors = batch.column("vector")
    sizes = np.diff(vectors.offsets.to_numpy())
    for size in np.unique(sizes):
        rows = np.flatnonzero(sizes == size)
        yield rows, _matrix(vectors.take(pa.array(rows)), int(size))
