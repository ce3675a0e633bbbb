"""Near-duplicate documents by ProbMinHash signatures.

Every shingle (a run of words) of a document sends out arrivals of a Poisson
process whose rate is the shingle's weight; each arrival falls on a random
register, and a register keeps the shingle that arrived first. Two documents
agree on a register with the probability Jaccard similarity of their weighted
shingles. A document is finished as soon as no further arrival can be first, so
the work grows with its shingles, not with shingles times registers.

Registers are joined into bands. Documents that share a band are candidates and
form clusters; within a cluster, shingle sets are compared exactly. A document
only has to be compared until it is linked, so groups of copies cost about one
comparison each. Large clusters are cut into blocks. Documents first meet those
of their own block, then the blocks' largest classes meet through one document
each. Only documents outside the cluster's largest class still have to be
compared with all blocks, so a large group of near copies costs work in line
with its size, and no link between classes is lost.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from itertools import groupby

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tidemark.llm.graphs import connected_components
from tidemark.llm.stages import broadcast_if_small, column, map_texts, sized_batches, small_batches, written
from tidemark.llm.words import mixed, split_words, window_hashes, word_hashes

STEP = np.uint64(0x9E3779B97F4A7C15)


def shingles(text: str | None, length: int = 5) -> tuple[np.ndarray, np.ndarray]:
    """The sorted hashes of a text's distinct shingles, and how often each
    occurs. A text of fewer words is one shingle."""
    hashes = word_hashes(split_words(text))
    if not len(hashes):
        return np.empty(0, np.uint64), np.empty(0, np.int64)
    return np.unique(window_hashes(hashes, min(length, len(hashes))), return_counts=True)


def prob_minhash(sets: list[np.ndarray], weights: list[np.ndarray], registers: int) -> np.ndarray:
    """One row of registers per set: the element whose arrival came first."""
    items = np.concatenate([np.empty(0, np.uint64), *sets])
    weight = np.concatenate([np.empty(0), *weights])
    owner = np.repeat(np.arange(len(sets)), [len(s) for s in sets])
    first = np.full((len(sets), registers), np.inf)
    winner = np.zeros((len(sets), registers), np.uint64)
    flat, won = first.ravel(), winner.ravel()
    seed, time = items.copy(), np.zeros(len(items))
    turn = 0
    while len(items):
        seed = seed + STEP
        draw = mixed(seed)
        time = time - np.log(((draw >> np.uint64(11)).astype(float) + 1) * 2.0**-53) / weight
        at = owner * registers + (mixed(draw) % np.uint64(registers)).astype(np.int64)
        early = np.flatnonzero(time < flat[at])
        np.minimum.at(flat, at[early], time[early])
        early = early[time[early] == flat[at[early]]]
        won[at[early]] = items[early]
        turn += 1
        if turn < 4 or turn % 16 == 0:
            present = np.unique(owner)
            latest = np.zeros(len(sets))
            latest[present] = first[present].max(axis=1)
            running = time < latest[owner]
            items, weight, owner, seed, time = items[running], weight[running], owner[running], seed[running], time[running]
    return winner


def band_hashes(signatures: np.ndarray, bands: int) -> np.ndarray:
    """A hash per band of registers; equal only within the same band."""
    rows = signatures.reshape(len(signatures), bands, -1)
    value = np.broadcast_to(np.arange(1, bands + 1, dtype=np.uint64) * STEP, rows.shape[:2])
    for i in range(rows.shape[2]):
        value = mixed(value ^ rows[:, :, i]) * STEP
    return value


def links_between(ids: list, sets: list[np.ndarray], similarity: float) -> Iterator[tuple]:
    """Links (a, b, Jaccard similarity) that connect exactly those documents
    which chains of pairs with at least ``similarity`` connect."""
    values, codes = np.unique(np.concatenate(sets), return_inverse=True)
    size = np.array([len(s) for s in sets])
    start = np.concatenate([[0], np.cumsum(size)[:-1]])
    own = np.split(codes, start[1:])
    marks = np.zeros(len(values), np.int32)
    left = np.arange(len(ids))
    codes_left, starts_left = codes, start
    reached: list[int] = []
    while len(left) or reached:
        if not reached:
            reached.append(int(left[0]))
            left = left[1:]
            codes_left, starts_left = codes_left[size[reached[0]] :], starts_left[1:] - size[reached[0]]
        if not len(left):
            break
        source = reached.pop()
        marks[own[source]] = 1
        common = np.add.reduceat(marks[codes_left], starts_left)
        marks[own[source]] = 0
        alike = common / (size[source] + size[left] - common)
        linked = alike >= similarity
        if linked.any():
            for i in np.flatnonzero(linked):
                yield ids[source], ids[left[i]], float(alike[i])
            reached.extend(left[linked].tolist())
            codes_left = codes_left[np.repeat(~linked, size[left])]
            left = left[~linked]
            starts_left = np.concatenate([[0], np.cumsum(size[left])[:-1]]).astype(int) if len(left) else starts_left[:0]


def near_duplicates(
    docs: DataFrame,
    similarity: float = 0.8,
    shingle: int = 5,
    bands: int = 64,
    rows: int = 10,
    block_docs: int = 4000,
    block_bytes: int = 8 << 20,
    doc_id: str = "doc_id",
    text: str = "text",
) -> DataFrame:
    """One row per document: ``doc_id, class_id``, the smallest id of its class.

    Documents are in one class if a chain of pairs links them whose shingle
    sets have a Jaccard similarity of at least ``similarity``. A pair at 0.8
    becomes a candidate with probability 0.9993, one at 0.85 with 0.999998.
    Every shingle has weight 1 in signatures, however often a text repeats it,
    so registers agree as often as the compared sets are alike. Texts that are NULL or have no
    word are alone in their class. Rows without an id have no class. An empty
    table gives no rows.
    """

    def sign(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in small_batches(sized_batches(batches, size=1 << 20)):  # arrivals take many times the texts' memory
            found = [shingles(t, shingle) for t in column(batch, "text")]
            signatures = prob_minhash([s for s, _ in found], [np.ones(len(s)) for s, _ in found], bands * rows)
            codes = list(band_hashes(signatures, bands).view(np.int64))
            yield pa.RecordBatch.from_arrays(
                [batch.column("doc_id"), batch.column("text_key"), batch.column("bytes"), pa.array(codes, pa.list_(pa.int64()))],
                ["doc_id", "text_key", "bytes", "bands"],
            )

    def take_sets(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in sized_batches(batches):
            sets = [shingles(t, shingle)[0].tobytes() for t in column(batch, "text")]
            yield pa.RecordBatch.from_arrays([*batch.columns[:-1], pa.array(sets, pa.binary())], [*batch.schema.names[:-1], "shingles"])

    def compare(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        keys = ("root", "i", "j")
        members = (row for b in small_batches(batches) for row in zip(*(column(b, c) for c in (*keys, "node", "shingles"))))
        found: list[tuple] = []
        for _, group in groupby(members, key=lambda row: row[:3]):
            ids, sets = zip(*((row[3], np.frombuffer(row[4], np.uint64)) for row in group))
            if len(ids) > 1:
                found.extend(links_between(ids, sets, similarity))
            if len(found) > 10_000:
                yield _links(found)
                found = []
        yield _links(found)

    keyed = docs.select(
        F.col(doc_id).cast("long").alias("doc_id"),
        F.when(F.col(text).rlike(r"[^\x20\x09-\x0D]"), F.sha2(text, 256)).alias("text_key"),
        F.octet_length(text).cast("long").alias("bytes"),
        F.col(text).alias("text"),
    )
    comparable = keyed.filter("doc_id is not null and text_key is not null")
    texts = written(
        map_texts(comparable, sign, "doc_id long, text_key string, bytes long, bands array<long>")
        .groupBy("text_key")
        .agg(F.min("doc_id").alias("node"), F.first("bytes").alias("bytes"), F.first("bands").alias("bands")),
        "near-dedup-signatures",
    )
    banded = texts.select("node", F.explode("bands").alias("band"))
    hubs = banded.groupBy(F.col("band").alias("shared")).agg(F.min("node").alias("hub"), F.count("*").alias("n")).filter("n > 1")
    hubs = broadcast_if_small(written(hubs.select("shared", "hub"), "near-dedup-bands"))
    candidates = banded.join(hubs, F.col("band") == F.col("shared")).select(F.col("node").alias("a"), F.col("hub").alias("b"))
    clusters = connected_components(written(candidates.filter("a <> b").distinct(), "near-dedup-candidates"))
    clusters = clusters.join(texts.select("node", "bytes"), "node")
    blocks = clusters.groupBy("root").agg(F.ceil(F.greatest(F.count("*") / block_docs, F.sum("bytes") / block_bytes)).cast("int").alias("blocks"))
    places = written(
        clusters.join(blocks, "root").select("root", "node", "blocks", F.pmod(F.xxhash64("node"), F.col("blocks")).cast("int").alias("own")),
        "near-dedup-clusters",
    )

    def compared(members: DataFrame, others: Column) -> DataFrame:
        """Links between members of a cluster whose blocks meet: each member's
        ``own`` block meets those in ``others``."""
        chosen = members.select("root", "node", "own", others.alias("others"))
        sets = map_texts(
            comparable.select("doc_id", "text")
            .join(broadcast_if_small(chosen), F.col("node") == F.col("doc_id"))
            .select("root", "node", "own", "others", "text"),
            take_sets,
            "root long, node long, own int, others array<int>, shingles binary",
        ).select("root", "node", "own", F.explode("others").alias("other"), "shingles")
        groups = sets.select("root", F.least("own", "other").alias("i"), F.greatest("own", "other").alias("j"), "node", "shingles")
        return written(
            groups.repartition("root", "i", "j").sortWithinPartitions("root", "i", "j", "node").mapInArrow(compare, "a long, b long, similarity double"),
            "near-dedup-links",
        )

    links = compared(places, F.array("own"))
    large = places.filter("blocks > 1")
    if not large.isEmpty():
        main = _with_class(large, links).groupBy("root", "own", "class").count().groupBy("root", "own").agg(F.max_by("class", "count").alias("node"))
        links = links.union(compared(written(main.withColumn("own", F.lit(0)), "near-dedup-leaders"), F.array("own")))
        links = links.union(compared(written(_outsiders(_with_class(large, links), block_docs), "near-dedup-outsiders"), F.col("partners")))
    classes = connected_components(links)
    classed = texts.join(classes.withColumnRenamed("node", "n"), F.col("node") == F.col("n"), "left").select(
        F.col("text_key").alias("k"), F.coalesce("root", "node").alias("class")
    )
    return keyed.drop("text").join(classed, (F.col("text_key") == F.col("k")) & F.col("doc_id").isNotNull(), "left").select(
        "doc_id", F.coalesce("class", "doc_id").alias("class_id")
    )


def one_of_each(docs: DataFrame, doc_id: str = "doc_id", text: str = "text", **settings) -> DataFrame:
    """The rows of ``docs`` with the smallest id of each class, one per id.

    ``settings`` go to ``near_duplicates``. Rows without an id are all kept."""
    kept = near_duplicates(docs, doc_id=doc_id, text=text, **settings).filter("doc_id = class_id").select("doc_id").distinct()
    rows = docs.select(F.struct(*[F.col(f"`{c}`") for c in docs.columns]).alias("row"), F.col(doc_id).cast("long").alias("id"))
    first = F.row_number().over(Window.partitionBy("id").orderBy(F.col(f"row.{text}").asc_nulls_last()))
    chosen = rows.join(kept, F.col("id") == F.col("doc_id")).withColumn("turn", first).filter("turn = 1")
    return chosen.select("row.*").unionByName(docs.filter(F.col(doc_id).isNull()))


def _with_class(members: DataFrame, links: DataFrame) -> DataFrame:
    """Adds the smallest node that links lead to from each member."""
    classes = connected_components(links).select(F.col("node").alias("n"), F.col("root").alias("class"))
    return members.join(classes, F.col("node") == F.col("n"), "left").select(*members.columns, F.coalesce("class", "node").alias("class"))


def _outsiders(members: DataFrame, block_docs: int) -> DataFrame:
    """The comparisons that are left in clusters of more than one class. Members
    outside the largest class form blocks of their own, which meet all others."""
    largest = members.groupBy("root", "class").count().groupBy("root").agg(F.max_by("class", "count").alias("main"), F.sum("count").alias("all"), F.max("count").alias("most"))
    apart = F.ceil((F.col("all") - F.col("most")) / block_docs).cast("int")
    split = members.join(largest.filter("most < all").withColumn("apart", apart), "root")
    outside = F.col("blocks") + F.pmod(F.xxhash64("node", F.lit(1)), F.col("apart")).cast("int")
    first = F.when(F.col("class") == F.col("main"), F.col("blocks")).otherwise(0)
    return split.select(
        "root",
        "node",
        F.when(F.col("class") == F.col("main"), F.col("own")).otherwise(outside).alias("own"),
        F.sequence(first, F.col("blocks") + F.col("apart") - 1).alias("all"),
    ).select("root", "node", "own", F.array_remove("all", F.col("own")).alias("partners"))


def _links(found: list[tuple]) -> pa.RecordBatch:
    a, b, alike = zip(*found) if found else ((), (), ())
    return pa.RecordBatch.from_arrays([pa.array(a, pa.int64()), pa.array(b, pa.int64()), pa.array(alike, pa.float64())], ["a", "b", "similarity"])
