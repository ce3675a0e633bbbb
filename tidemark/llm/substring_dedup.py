"""Removal of passages that an earlier document already has.

A passage is a window of consecutive words. Half a window is an anchor: every
window of the earlier document contains a whole block of half its length that
starts at a multiple of that length. These non-overlapping blocks are indexed
and probed with every rolling half window of all documents, so a repeated
window always leaves a hit on both sides. Hits are then extended: every whole
window around a hit is compared with the windows around the others, and the
overlapping windows that repeat make up the maximal repeat to remove.

Documents are dealt out in groups of bounded size. A group sends each hash once
to the bucket that is responsible for it and gets back those that are shared.
A passage in a third of all documents therefore costs one hash per group, and
neither pairs of documents nor positions are ever listed.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tidemark.llm.stages import column, small_batches
from tidemark.llm.words import split_words, window_hashes, word_hashes

WHOLE_BASE = 0xC2B2AE3D27D4EB4F
LOW = np.uint64(0xFFFFFFFF)


def _planes(values: np.ndarray) -> bytes:
    """The values' bytes by significance, which compress well once sorted."""
    return np.ascontiguousarray(values.view(np.uint8).reshape(len(values), -1).T).tobytes()


def _from_planes(data: bytes, kind: type) -> np.ndarray:
    width = np.dtype(kind).itemsize
    return np.ascontiguousarray(np.frombuffer(data, np.uint8).reshape(width, -1).T).view(kind).ravel()


def _anchors(hashes: np.ndarray, half: int, buckets: int) -> np.ndarray:
    """Rolling half windows as bucket (upper 32 bits) and key (lower 32 bits)."""
    rolling = window_hashes(hashes, half)
    return ((rolling >> np.uint64(32)) % np.uint64(buckets)) << np.uint64(32) | (rolling & LOW)


def _around_hits(anchors: np.ndarray, shared: np.ndarray, half: int) -> np.ndarray:
    """Which whole windows (by first word) contain a shared half window."""
    if len(anchors) <= half or not len(shared):
        return np.zeros(max(0, len(anchors) - half), bool)
    at = np.minimum(np.searchsorted(shared, anchors), len(shared) - 1)
    upto = np.concatenate([[0], np.cumsum(shared[at] == anchors)])
    return upto[half + 1 :] > upto[: -half - 1]


def _documents(table: pa.Table) -> Iterator[tuple[int, list[bytes]]]:
    for batch in small_batches(table.to_batches()):
        for doc_id, text in zip(column(batch, "doc_id"), column(batch, "text")):
            yield doc_id, split_words(text)


def _by_bucket(codes: np.ndarray) -> Iterator[tuple[int, slice]]:
    """Slices of sorted codes with the same upper 32 bits."""
    bucket = (codes >> np.uint64(32)).astype(np.int64)
    cuts = np.flatnonzero(np.diff(bucket)) + 1
    for start, end in zip([0, *cuts], [*cuts, len(codes)]):
        if end > start:
            yield int(bucket[start]), slice(start, end)


def remove_repeats(
    docs: DataFrame, window: int = 50, doc_id: str = "doc_id", text: str = "text", group_chars: int = 8_000_000
) -> DataFrame:
    """One row per document: ``doc_id, n_words, n_removed, kept_text``.

    Words are runs of characters other than ASCII white space. A word goes if a
    window of ``window`` words (an even number) covers it and the same words
    also start somewhere in a document with a smaller id. Windows are judged on
    the input, not on what is left. ``kept_text`` joins the kept words with one
    space. Ids are whole numbers. Rows without an id are returned whole and not
    compared; rows that share an id don't count as earlier than each other;
    NULL texts have no words; an empty table gives no rows.
    """
    half = window // 2
    spark = docs.sparkSession
    chars = docs.agg(F.sum(F.length(text))).first()[0] or 0
    groups = max(int(spark.conf.get("spark.sql.shuffle.partitions")), chars // group_chars + 1)
    buckets = groups
    dealt = docs.select(
        F.pmod(F.xxhash64(F.coalesce(F.col(doc_id), F.length(text))), F.lit(groups)).cast("int").alias("part"),
        F.col(doc_id).cast("long").alias("doc_id"),
        F.col(text).alias("text"),
    )

    def send_anchors(table: pa.Table) -> pa.Table:
        part = table.column("part")[0].as_py()
        own, blocks = [], []
        for doc, words in _documents(table):
            anchors = _anchors(word_hashes(words), half, buckets)
            if doc is not None and len(anchors) > half:
                own.append(np.unique(anchors))
                blocks.append(anchors[::half])
        codes, copies = np.unique(np.concatenate([np.empty(0, np.uint64), *own]), return_counts=True)
        # Bit 0: some document has it as a block. Bit 1: several documents have it.
        flags = (copies > 1).astype(np.uint8) * 2
        flags[np.searchsorted(codes, np.concatenate([np.empty(0, np.uint64), *blocks]))] |= 1
        rows = [(part, b, _planes((codes[s] & LOW).astype(np.uint32)), flags[s].tobytes()) for b, s in _by_bucket(codes)]
        return _table(rows, {"part": pa.int32(), "bucket": pa.int32(), "keys": pa.binary(), "flags": pa.binary()})

    def find_shared(table: pa.Table) -> pa.Table:
        keys = [_from_planes(k, np.uint32) for k in column(table, "keys")]
        every = np.concatenate(keys)
        order = np.argsort(every, kind="stable")
        flags = np.frombuffer(b"".join(column(table, "flags")), np.uint8)[order]
        codes, first, copies = np.unique(every[order], return_index=True, return_counts=True)
        seen = np.bitwise_or.reduceat(flags, first)
        shared = codes[(seen & 1 > 0) & ((copies > 1) | (seen & 2 > 0))]
        rows = []
        for part, bucket, sent in zip(column(table, "part"), column(table, "bucket"), keys):
            back = np.intersect1d(sent, shared, assume_unique=True)
            if len(back):
                rows.append((part, _planes(back.astype(np.uint64) | np.uint64(bucket) << np.uint64(32))))
        return _table(rows, {"part": pa.int32(), "shared": pa.binary()})

    def send_windows(table: pa.Table, hits: pa.Table) -> pa.Table:
        if not table.num_rows or not hits.num_rows:
            return _table([], WINDOWS)
        shared = np.sort(np.concatenate([_from_planes(k, np.uint64) for k in column(hits, "shared")]))
        found, owners = [np.empty(0, np.uint64)], [np.empty(0, np.int64)]
        for doc, words in _documents(table):
            hashes = word_hashes(words)
            near = _around_hits(_anchors(hashes, half, buckets), shared, half)
            if doc is not None and near.any():
                whole = np.unique(window_hashes(hashes, window, WHOLE_BASE)[near])
                found.append(whole)
                owners.append(np.full(len(whole), doc))
        keys, docs_of = np.concatenate(found), np.concatenate(owners)
        order = np.lexsort([docs_of, keys])
        keys, first, copies = np.unique(keys[order], return_index=True, return_counts=True)
        earliest = docs_of[order][first]
        part = table.column("part")[0].as_py()
        bucket = (keys % np.uint64(buckets)).astype(np.int64)
        order = np.argsort(bucket, kind="stable")
        cuts = np.searchsorted(bucket[order], np.arange(buckets + 1))
        rows = []
        for b in np.unique(bucket):
            own = order[cuts[b] : cuts[b + 1]]
            rows.append((part, int(b), _planes(keys[own]), _planes(earliest[own]), (copies[own] > 1).tobytes()))
        return _table(rows, WINDOWS)

    def find_earliest(table: pa.Table) -> pa.Table:
        keys = [_from_planes(k, np.uint64) for k in column(table, "keys")]
        every = np.concatenate(keys)
        owners = np.concatenate([_from_planes(d, np.int64) for d in column(table, "docs")])
        several = np.frombuffer(b"".join(column(table, "several")), bool)
        order = np.argsort(every, kind="stable")
        codes, first, copies = np.unique(every[order], return_index=True, return_counts=True)
        earliest = np.minimum.reduceat(owners[order], first)
        repeated = (copies > 1) | np.logical_or.reduceat(several[order], first)
        codes, earliest = codes[repeated], earliest[repeated]
        rows = []
        for part, sent in zip(column(table, "part"), keys):
            back, at, _ = np.intersect1d(codes, sent, assume_unique=True, return_indices=True)
            if len(back):
                rows.append((part, _planes(back), _planes(earliest[at])))
        return _table(rows, {"part": pa.int32(), "keys": pa.binary(), "docs": pa.binary()})

    def cut(table: pa.Table, repeats: pa.Table) -> pa.Table:
        keys = np.concatenate([np.empty(0, np.uint64), *(_from_planes(k, np.uint64) for k in column(repeats, "keys"))])
        earliest = np.concatenate([np.empty(0, np.int64), *(_from_planes(d, np.int64) for d in column(repeats, "docs"))])
        order = np.argsort(keys)
        keys, earliest = keys[order], earliest[order]
        rows = []
        for doc, words in _documents(table):
            n_words, removed = len(words), 0
            if doc is not None and n_words >= window and len(keys):
                whole = window_hashes(word_hashes(words), window, WHOLE_BASE)
                at = np.minimum(np.searchsorted(keys, whole), len(keys) - 1)
                starts = np.flatnonzero((keys[at] == whole) & (earliest[at] < doc))
                edges = np.zeros(n_words + 1, np.int64)
                np.add.at(edges, starts, 1)
                np.add.at(edges, starts + window, -1)
                keep = np.cumsum(edges[:-1]) == 0
                removed = n_words - int(keep.sum())
                if removed:
                    words = [words[i] for i in np.flatnonzero(keep)]
            rows.append((doc, n_words, removed, b" ".join(words).decode()))
        return _table(rows, {"doc_id": pa.int64(), "n_words": pa.int64(), "n_removed": pa.int64(), "kept_text": pa.string()})

    by_part = dealt.groupBy("part")
    anchors = by_part.applyInArrow(send_anchors, "part int, bucket int, keys binary, flags binary")
    hits = anchors.groupBy("bucket").applyInArrow(find_shared, "part int, shared binary")
    around = by_part.cogroup(hits.groupBy("part")).applyInArrow(
        send_windows, "part int, bucket int, keys binary, docs binary, several binary"
    )
    repeats = around.groupBy("bucket").applyInArrow(find_earliest, "part int, keys binary, docs binary")
    return by_part.cogroup(repeats.groupBy("part")).applyInArrow(
        cut, "doc_id long, n_words long, n_removed long, kept_text string"
    )


WINDOWS = {"part": pa.int32(), "bucket": pa.int32(), "keys": pa.binary(), "docs": pa.binary(), "several": pa.binary()}


def _table(rows: list[tuple], kinds: dict[str, pa.DataType]) -> pa.Table:
    columns = list(zip(*rows)) or [()] * len(kinds)
    return pa.table({name: pa.array(c, kind) for (name, kind), c in zip(kinds.items(), columns)})
