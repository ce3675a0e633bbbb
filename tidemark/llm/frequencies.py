"""Document frequencies of a given vocabulary."""

from __future__ import annotations

from collections import Counter
from collections.abc import Iterable, Iterator

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tidemark.llm.stages import column, small_batches

#: Lower-cases A-Z; turns every other ASCII character but a-z and 0-9 into a space.
WORD_BYTES = bytes(
    c + 32 if 65 <= c <= 90 else c if c >= 128 or 48 <= c <= 57 or 97 <= c <= 122 else 32 for c in range(256)
)


def plain_words(text: str | None) -> list[bytes]:
    """Words of letters and digits, A-Z in lower case."""
    return (text or "").encode().translate(WORD_BYTES).split()


def document_frequencies(docs: DataFrame, vocabulary: set[bytes], text: str = "text") -> tuple[int, dict[bytes, int]]:
    """Number of documents, and of those that hold each word of the vocabulary.

    All documents are counted; no more than one row per word reaches the driver.
    """

    def count(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        found: Counter = Counter()
        for batch in small_batches(batches):
            found[b""] += batch.num_rows
            for value in column(batch, "text"):
                found.update(vocabulary.intersection(plain_words(value)))
        yield pa.RecordBatch.from_arrays([pa.array(list(found), pa.binary()), pa.array(found.values(), pa.int64())], ["word", "n"])

    counted = docs.select(F.col(text).alias("text")).mapInArrow(count, "word binary, n long").groupBy("word").agg(F.sum("n").alias("n"))
    counts = {bytes(r["word"]): r["n"] for r in counted.collect()}
    return counts.pop(b"", 0), counts
