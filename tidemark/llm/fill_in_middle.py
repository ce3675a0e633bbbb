"""Fill-in-the-middle training texts: a document's middle is moved to its end.

A text may be cut only between its tokens (a word with the white space before
it). Its possible cuts form a sorted set of offsets, kept the way roaring
bitmaps are: offsets with the same high bits share a container, which is a list
of values, a bitmap or a list of runs, whichever is smallest. Running totals of
the containers' sizes lead to the container that holds the n-th cut, and a
search inside it gives the offset. So a long text costs a few kilobytes per
65,536 characters, however it is cut.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tidemark.llm.stages import column, id_type, map_texts, sized_batches

CONTAINER = 1 << 16
PREFIX, SUFFIX, MIDDLE = "<P>", "<S>", "<M>"


class Values(NamedTuple):
    """A container's low bits as a sorted list."""

    values: np.ndarray

    def select(self, n: int) -> int:
        return int(self.values[n])


class Bitmap(NamedTuple):
    """A container as one bit for each possible value."""

    octets: np.ndarray

    def select(self, n: int) -> int:
        totals = np.cumsum(np.bitwise_count(self.octets), dtype=np.int64)
        at = int(np.searchsorted(totals, n, "right"))
        before = int(totals[at - 1]) if at else 0
        return at * 8 + int(np.flatnonzero(np.unpackbits(self.octets[at : at + 1], bitorder="little"))[n - before])


class Runs(NamedTuple):
    """A container as first values of runs, and how many values precede each."""

    first: np.ndarray
    before: np.ndarray

    def select(self, n: int) -> int:
        run = int(np.searchsorted(self.before, n, "right")) - 1
        return int(self.first[run]) + n - int(self.before[run])


def container(values: np.ndarray) -> Values | Bitmap | Runs:
    """The smallest container for sorted distinct values below 65,536."""
    starts = np.flatnonzero(np.diff(values, prepend=-2) != 1)
    if 4 * len(starts) < min(2 * len(values), CONTAINER // 8):
        return Runs(values[starts].astype(np.uint16), starts.astype(np.int32))
    if 2 * len(values) <= CONTAINER // 8:
        return Values(values.astype(np.uint16))
    bits = np.zeros(CONTAINER, bool)
    bits[values] = True
    return Bitmap(np.packbits(bits, bitorder="little"))


class OffsetSet:
    """A sorted set of offsets, built from blocks of 65,536 in rising order."""

    def __init__(self, blocks: Iterable[np.ndarray]):
        self.containers, totals = [], [0]
        for values in blocks:
            self.containers.append(container(values) if len(values) else None)
            totals.append(totals[-1] + len(values))
        self.totals = np.array(totals)

    def __len__(self) -> int:
        return int(self.totals[-1])

    def select(self, n: int) -> int:
        """The ``n``-th smallest offset, from 0."""
        at = int(np.searchsorted(self.totals, n, "right")) - 1
        return at * CONTAINER + self.containers[at].select(n - int(self.totals[at]))


def cut_offsets(text: str) -> OffsetSet:
    """Where the text may be cut: at its start, after every word, at its end."""

    def blocks() -> Iterator[np.ndarray]:
        after_word = False
        for start in range(0, len(text) + 1, CONTAINER):
            codes = np.frombuffer(text[start : start + CONTAINER].encode("utf-32-le"), np.uint32)
            solid = (codes != 32) & ((codes < 9) | (codes > 13))
            cut = ~solid & np.concatenate([[after_word], solid])[:-1]
            cut[:1] |= start == 0
            after_word = solid[-1:].any()
            values = np.flatnonzero(cut)
            yield values if len(codes) == CONTAINER else np.append(values, len(codes))

    return OffsetSet(blocks())


def fill_in_middle(
    docs: DataFrame, percent: int = 50, suffix_first: int = 80, seed: int = 42, doc_id: str = "doc_id", text: str = "text"
) -> DataFrame:
    """One row per document: ``doc_id, n`` (its tokens) ``, form, prefix_chars,
    middle_chars`` and ``output``, the text to train on.

    ``percent`` of the documents are rearranged: form ``psm`` gives the prefix,
    the suffix and the middle, each after its marker; ``spm``, which
    ``suffix_first`` percent of them get, gives the suffix before the prefix.
    Other documents keep their text (form ``plain``, lengths NULL), as do those
    without text and those that hold a marker. Both cuts and the form follow
    from a hash of ``seed`` and the id, so a rerun gives the same rows, and so do
    rows with equal ids and texts. NULL texts count as empty, NULL ids as empty
    strings. An empty table gives no rows.
    """

    def rearrange(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in sized_batches(batches):
            rows = [_rearranged(*row) for row in zip(*(column(batch, c) for c in ("text", "form", "h1", "h2")))]
            columns = [pa.array(c, t) for c, t in zip(zip(*rows), (pa.int64(), pa.int64(), pa.int64(), pa.string()))]
            yield pa.RecordBatch.from_arrays(
                [batch.column("doc_id"), batch.column("form"), *columns], ["doc_id", "form", "n", "prefix_chars", "middle_chars", "output"]
            )

    digest = F.sha2(F.concat(F.lit(f"{seed}:"), F.coalesce(F.col(doc_id).cast("string"), F.lit(""))), 256)

    def draw(k: int) -> Column:
        return F.conv(F.substring(digest, 8 * k - 7, 8), 16, 10).cast("long")

    whole = F.coalesce(F.col(text), F.lit(""))
    marked = whole.contains(PREFIX) | whole.contains(SUFFIX) | whole.contains(MIDDLE)
    form = (
        F.when((whole == "") | marked | (draw(3) % 100 >= percent), "plain")
        .when(draw(4) % 100 < suffix_first, "spm")
        .otherwise("psm")
    )
    chosen = docs.select(F.col(doc_id).alias("doc_id"), whole.alias("text"), form.alias("form"), draw(1).alias("h1"), draw(2).alias("h2"))
    found = map_texts(
        chosen, rearrange, f"doc_id {id_type(docs, doc_id)}, form string, n long, prefix_chars long, middle_chars long, output string"
    )
    return found.select("doc_id", "n", "form", "prefix_chars", "middle_chars", "output")


def restored_text(output: Column, form: Column) -> Column:
    """The document's own text from what ``fill_in_middle`` made of it."""
    parts = F.split(output, f"{PREFIX}|{SUFFIX}|{MIDDLE}", -1)
    return (
        F.when(form == "psm", F.concat(parts[1], parts[3], parts[2]))
        .when(form == "spm", F.concat(parts[2], parts[3], parts[1]))
        .otherwise(output)
    )


def _rearranged(text: str, form: str, h1: int, h2: int) -> tuple[int, int | None, int | None, str]:
    cuts = cut_offsets(text)
    if form == "plain":
        return len(cuts) - 1, None, None, text
    a, b = sorted(cuts.select(h % len(cuts)) for h in (h1, h2))
    prefix, middle, suffix = text[:a], text[a:b], text[b:]
    parts = (PREFIX, prefix, SUFFIX, suffix) if form == "psm" else (SUFFIX, suffix, PREFIX, prefix)
    return len(cuts) - 1, a, b - a, "".join((*parts, MIDDLE, middle))
