"""Benchmark decontamination by latent semantic retrieval.

Documents are read in overlapping passages. Passages and benchmark items become
TF-IDF vectors over the items' own rarer words, and a randomised singular value
decomposition of all passages gives a latent space in which they are compared
by cosine, and by how much of the item's vector the passage covers, which other
words in the passage can't lower. Candidates are then checked word by word: the longest common
subsequence, weighted by word rarity, tells copies and paraphrases from texts
on the same subject, and the item's closing words, where its answer stands,
have to be there as well unless nearly all of the item is.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from itertools import chain, islice, repeat
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tidemark.llm.frequencies import document_frequencies, plain_words
from tidemark.llm.stages import column, map_texts, small_batches

PASSAGE = 96
STRIDE = PASSAGE // 2
ITEM_TERMS = 10


class Item(NamedTuple):
    """A piece of a benchmark item, at most a passage long."""

    item_id: object
    words: list[bytes]
    whole: list[bytes]  # the item's words
    at: int  # where the piece starts among them


class Space(NamedTuple):
    """Everything that scoring needs, sent to each executor once."""

    items: list[Item]
    columns: dict[bytes, int]  # of the vocabulary's rarer words
    idf: np.ndarray
    rarity: dict[bytes, float]  # of all the items' words
    basis: np.ndarray  # words x latent dimensions
    latent_items: np.ndarray  # of length 1
    lengths: np.ndarray  # of the items before that
    most: np.ndarray  # what each word can add at most: to the product with an item, to an item's cover
    least_terms: int
    least_cosine: float
    least_cover: float


def pieces_of(item_id: object, words: list[bytes]) -> list[Item]:
    """Pieces that hold every word of an item; the last ends with its last word."""
    starts = [*range(0, len(words) - PASSAGE, PASSAGE), max(0, len(words) - PASSAGE)]
    return [Item(item_id, words[i : i + PASSAGE], words, i) for i in starts]


class Passages(NamedTuple):
    """Sparse TF-IDF rows: sorted entries (row, column, weight), and each row's
    place in its text."""

    rows: np.ndarray
    columns: np.ndarray
    weights: np.ndarray
    owner: np.ndarray
    start: np.ndarray


def passages_of(texts: list[list[bytes]], columns: dict[bytes, int], idf: np.ndarray) -> Passages:
    sizes = np.fromiter(map(len, texts), int, len(texts))
    found = np.fromiter(map(columns.get, chain.from_iterable(texts), repeat(-1)), int, sizes.sum())
    at = np.flatnonzero(found >= 0)
    col, ends = found[at], np.cumsum(sizes)
    text = np.searchsorted(ends, at, side="right")
    stride = (at - (ends - sizes)[text]) // STRIDE
    last = np.maximum(0, (sizes - 1) // STRIDE - 1)
    first = np.cumsum(last + 1) - (last + 1)
    row, before = np.minimum(stride, last[text]), np.maximum(stride - 1, 0)
    both = before < row
    row = np.concatenate([row + first[text], (before + first[text])[both]])
    codes, counts = np.unique(row * len(idf) + np.concatenate([col, col[both]]), return_counts=True)
    row, col = codes // len(idf), codes % len(idf)
    owner = np.repeat(np.arange(len(texts)), last + 1)
    start = (np.arange(len(owner)) - first[owner]) * STRIDE
    return Passages(row, col, (1 + np.log(counts)).astype(np.float32) * idf[col], owner, start)


def _sums(table: np.ndarray, picked: np.ndarray, weights: np.ndarray, keys: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The different keys, and for each the weighted sum of the table's rows that
    its entries pick. Keys are sorted.

    A product for each key is many times faster than ``np.add.reduceat`` over
    wide rows, and never holds a wide row for every entry."""
    found, first = np.unique(keys, return_index=True)
    sums = np.empty((len(found), table.shape[1]), table.dtype)
    begins = first.tolist()
    for i, (begin, end) in enumerate(zip(begins, [*begins[1:], len(keys)])):
        np.dot(weights[begin:end], table[picked[begin:end]], out=sums[i])
    return found, sums


def add_to_sketch(sketch: np.ndarray, p: Passages, test: np.ndarray, scale: float = 1.0) -> None:
    """Adds A'(A test) to the sketch, A being the passages' matrix."""
    cuts = np.unique(np.searchsorted(p.rows, p.rows[::50_000])).tolist()  # between passages
    for begin, end in zip(cuts, [*cuts[1:], len(p.rows)]):
        rows, cols, weights = p.rows[begin:end], p.columns[begin:end], p.weights[begin:end]
        found, seen = _sums(test, cols, weights, rows)
        order = np.argsort(cols, kind="stable")
        words, total = _sums(seen, np.searchsorted(found, rows)[order], (weights * np.float32(scale))[order], cols[order])
        sketch[words] += total


def latent_basis(sketch: np.ndarray, test: np.ndarray) -> np.ndarray:
    """Right singular vectors of A from the one-pass sketch A'A test."""
    core = test.T @ sketch
    value, vector = np.linalg.eigh((core + core.T) / 2)
    good = value > value.max(initial=0) * 1e-6
    left, size, _ = np.linalg.svd(sketch @ (vector[:, good] / np.sqrt(value[good])), full_matrices=False)
    return left[:, size > size.max(initial=0) * 1e-4].astype(np.float32)


def common_share(item: list[bytes], text: list[bytes], rarity: dict[bytes, float], least: float = 0.0) -> float:
    """The heaviest common subsequence's share of the item's weight; 0 if the
    words that both have, in any order, already weigh less than ``least``."""
    whole = sum(rarity[w] for w in item)
    present = set(text)
    if sum(rarity[w] for w in item if w in present) < least * whole:
        return 0.0
    codes = {w: i for i, w in enumerate(dict.fromkeys(item))}
    own = np.array([codes.get(w, -1) for w in text])
    best = np.zeros(len(text) + 1)
    for word in item:
        longer = np.where(own == codes[word], best[:-1] + rarity[word], 0)
        best[1:] = np.maximum.accumulate(np.maximum(best[1:], longer))
    return float(best[-1] / whole)


def fit_space(docs: DataFrame, items: list[Item], latent: int, most_common: float, least_cosine: float, least_cover: float, seed: int = 3) -> Space:
    """Counts the items' words over all documents, then sketches all passages.

    Vectors are over the words that at most the share ``most_common`` of the
    documents has, and over every item's rarest words, however common.

    Items count heavily among the passages, so that the latent space holds
    every item, also one that no document has."""
    vocabulary = {w for item in items for w in item.whole}
    n_docs, counts = document_frequencies(docs, vocabulary)
    rarity = {w: float(np.log((n_docs + 1) / (counts.get(w, 0) + 1)) + 0.01) for w in vocabulary}
    rare = {w for item in items for w in item.words if counts.get(w, 0) <= most_common * n_docs}
    for item in items:
        rare.update(sorted(set(item.words), key=lambda w: (-rarity[w], w))[:ITEM_TERMS])
    rare = sorted(rare)
    columns = {w: i for i, w in enumerate(rare)}
    idf = np.array([rarity[w] for w in rare], np.float32)
    size = min(latent, len(rare))
    test = np.linalg.qr(np.random.default_rng(seed).standard_normal((len(rare), size)))[0].astype(np.float32)
    shared = docs.sparkSession.sparkContext.broadcast((columns, idf, test))
    step = max(1, (1 << 18) // size)

    def sketch_part(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        columns, idf, test = shared.value
        sketch = np.zeros(test.shape, np.float32)
        for batch in small_batches(batches):
            add_to_sketch(sketch, passages_of([plain_words(t) for t in column(batch, "text")], columns, idf), test)
        starts = range(0, len(sketch), step)
        yield pa.RecordBatch.from_arrays(
            [pa.array(starts, pa.int32()), pa.array([sketch[i : i + step].tobytes() for i in starts], pa.binary())], ["first", "part"]
        )

    def add_up(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        first, total = None, 0
        for batch in batches:
            first = batch.column("first")[0].as_py()
            for part in column(batch, "part"):
                total = total + np.frombuffer(part, np.float32).astype(float)
        yield pa.RecordBatch.from_arrays([pa.array([first], pa.int32()), pa.array([total.tobytes()], pa.binary())], ["first", "part"])

    parts = docs.select("text").mapInArrow(sketch_part, "first int, part binary").groupBy("first")
    sketch = np.zeros(test.shape)
    for row in parts.applyInArrow(add_up, "first int, part binary").toLocalIterator():
        part = np.frombuffer(row["part"]).reshape(-1, size)
        sketch[row["first"] : row["first"] + len(part)] = part
    # An item has a single passage here, whatever its length.
    own = [(number, columns[w]) for number, item in enumerate(items) for w in dict.fromkeys(item.words) if w in columns]
    rows, cols = np.array(own).T
    as_passages = Passages(rows, cols, idf[cols], rows, rows)
    add_to_sketch(sketch, as_passages, test, scale=max(1.0, float(n_docs)))
    basis = latent_basis(sketch, test)
    latent_items = np.zeros((len(items), basis.shape[1]), np.float32)
    found, sums = _sums(basis, cols, idf[cols], rows)
    latent_items[found] = sums
    lengths = np.maximum(np.linalg.norm(latent_items, axis=1), 1e-9)
    latent_items /= lengths[:, None]
    along = basis @ latent_items.T
    most = np.stack([along.max(axis=1), (along / lengths).max(axis=1)], axis=1)
    least_terms = PASSAGE
    for number in found:
        weight = np.sort(idf[cols[rows == number]].astype(float) ** 2)[::-1]
        least_terms = min(least_terms, 1 + int(np.searchsorted(np.cumsum(weight), min(least_cosine**2, least_cover) * weight.sum())))
    return Space(items, columns, idf, rarity, basis, latent_items, lengths, most, least_terms, least_cosine, least_cover)


def leaks_in(texts: list[list[bytes]], space: Space, least_share: float, sure_share: float) -> list[list[dict]]:
    """Verified benchmark items in each text."""
    found: list[dict] = [{} for _ in texts]
    p = passages_of(texts, space.columns, space.idf)
    rows, first, terms = np.unique(p.rows, return_index=True, return_counts=True)
    if not len(rows):
        return [[] for _ in texts]
    # Fewer rare words can't reach any item's least cosine or, counted once, cover.
    # Nor can words that fall short even if each had the item that suits it best.
    squares = np.add.reduceat(p.weights**2, first)
    most = np.add.reduceat(space.most[p.columns] * p.weights[:, None], first) * (1 + 1e-4) + 1e-4
    near = (most[:, 0] >= space.least_cosine * np.sqrt(squares)) | (most[:, 1] >= space.least_cover)
    chosen = (terms >= space.least_terms) & near
    enough, squares = np.repeat(chosen, terms), squares[chosen]
    rows, cols, weights = p.rows[enough], p.columns[enough], p.weights[enough]
    if len(rows):
        at, latent = _sums(space.basis, cols, weights, rows)
        along = latent @ space.latent_items.T
        cosine = along / np.sqrt(squares)[:, None]
        for i, number in zip(*np.nonzero((cosine >= space.least_cosine) | (along >= space.least_cover * space.lengths))):
            text, start = p.owner[at[i]], int(p.start[at[i]])
            item = space.items[number]
            # Room for the whole item, with half as many words again.
            before, after = item.at * 3 // 2, (len(item.whole) - item.at - len(item.words)) * 3 // 2
            around = texts[text][max(0, start - before - STRIDE) : start + PASSAGE + after + STRIDE]
            share = common_share(item.whole, around, space.rarity, least_share)
            if len(item.words) < len(item.whole):
                share = max(share, common_share(item.words, around, space.rarity, least_share))
            if share < least_share or share <= found[text].get(item.item_id, {"share": 0})["share"]:
                continue
            answer = common_share(item.whole[-max(3, len(item.whole) // 5) :], around, space.rarity)
            if share >= sure_share or answer >= least_share:
                found[text][item.item_id] = {
                    "item_id": item.item_id, "word": start, "cosine": float(cosine[i, number]), "share": share, "answer": answer
                }
    return [list(f.values()) for f in found]


def with_leaks(
    docs: DataFrame,
    benchmark: DataFrame,
    least_share: float = 0.5,
    sure_share: float = 0.7,
    least_cosine: float = 0.25,
    least_cover: float = 0.25,
    most_common: float = 0.005,
    latent: int = 256,
    block_items: int = 200,
    text: str = "text",
    item_id: str = "item_id",
    item_text: str = "text",
) -> DataFrame:
    """``docs`` with a column ``leaks``: the benchmark items found in each row, as
    ``item_id, word`` (where the passage starts) ``, cosine, share, answer``.

    An item counts if its words make up a common subsequence with the text of
    at least ``sure_share`` of the item's weight, or of ``least_share`` when its
    last fifth reaches ``least_share`` too. Items longer than a passage are
    searched in pieces, and a piece's share counts like the item's. Items are taken in blocks of ``block_items``, each with
    a latent space of its own, so what executors hold is bounded however long
    the benchmark is. Items without a word and NULL texts match nothing. A
    column of ``docs`` already named ``leaks`` is replaced.
    """
    key = benchmark.schema[item_id].dataType.simpleString()
    leak = f"array<struct<item_id:{key},word:long,cosine:double,share:double,answer:double>>"
    kept = [f"`{c}`" for c in docs.columns if c != "leaks"]
    result = docs.select(*kept).withColumn("leaks", F.array().cast(leak))
    texts = docs.select(F.col(text).alias("text"))
    pieces = (
        piece
        for row in benchmark.select(item_id, item_text).toLocalIterator()
        if (words := plain_words(row[1]))
        for piece in pieces_of(row[0], words)
    )
    while block := list(islice(pieces, block_items)):
        space = fit_space(texts, block, latent, most_common, least_cosine, least_cover)
        result = _add_leaks(result, docs.sparkSession.sparkContext.broadcast(space), text, least_share, sure_share)
    return result


def _add_leaks(docs: DataFrame, space, text: str, least_share: float, sure_share: float) -> DataFrame:
    def search(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in small_batches(batches):
            found = leaks_in([plain_words(t) for t in column(batch, text)], space.value, least_share, sure_share)
            both = [old + new for old, new in zip(column(batch, "leaks"), found)]
            at = batch.schema.get_field_index("leaks")
            yield batch.set_column(at, batch.schema.field(at), pa.array(both, batch.schema.field(at).type))

    return map_texts(docs, search, docs.schema)
