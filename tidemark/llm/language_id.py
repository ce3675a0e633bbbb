"""Language identification by compression.

For every language, a dictionary is filled with known text. A text is cut into
pieces, each reduced to its distinct words and compressed with each dictionary;
the language that leaves the fewest bytes in all shares the most letter
sequences with the text. A dictionary saves a limited number of bytes each time
it is used, so with pieces of one size the saving grows with the text.
"""

from __future__ import annotations

import re
from collections.abc import Iterable, Iterator

import pyarrow as pa
import zstandard
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tidemark.llm.stages import column, map_texts, small_batches

UNKNOWN = "und"
LETTER = re.compile(r"[^\W\d_]")
#: Keeps lower-case letters and bytes beyond ASCII; the rest becomes a space.
LETTERS_ONLY = bytes(c if c >= 128 or 97 <= c <= 122 else 32 for c in range(256))
PIECE_BYTES = 1 << 14


def distinct_words(text: str | None) -> Iterator[bytes]:
    """The words in lower case of each piece of the text, each once a piece;
    nothing if the text has no letter. Pieces end between words if they can."""
    if not text or not LETTER.search(text):
        return
    letters = text.lower().encode().translate(LETTERS_ONLY)
    start = 0
    while start < len(letters):
        end = start + PIECE_BYTES
        if end < len(letters):
            end = letters.rfind(b" ", start, end) + 1 or end
        if words := letters[start:end].split():
            yield b" " + b" ".join(dict.fromkeys(words)) + b" "
        start = end


def fit_dictionaries(
    labelled: DataFrame,
    text: str = "text",
    lang: str = "lang",
    dictionary_bytes: int = 32_000,
    excerpt_chars: int = 800,
    seed: int = 5,
) -> dict[str, bytes]:
    """A dictionary by language, the languages with most rows first.

    A language's dictionary holds at most ``dictionary_bytes``, in excerpts of
    ``excerpt_chars`` from texts drawn by hash, so the sample that reaches the
    driver is bounded per language. Copies count as one excerpt. Rows with a
    NULL text or language are left out; without any labelled row there is no
    dictionary.
    """
    per_lang = 2 * dictionary_bytes // excerpt_chars
    known = labelled.select(F.col(lang).alias("lang"), F.substring(text, 1, excerpt_chars).alias("text")).filter(
        F.col("lang").isNotNull() & F.col("text").isNotNull()
    )
    draw = F.pmod(F.xxhash64(F.lit(seed), "text"), F.lit(1 << 30))
    known = known.withColumn("draw", draw)
    sizes = known.groupBy("lang").agg(F.count("*").alias("rows"), F.approx_count_distinct("draw").alias("excerpts")).collect()
    if not sizes:
        return {}
    sizes.sort(key=lambda r: (-r["rows"], r["lang"]))
    share = F.create_map(*[F.lit(x) for r in sizes for x in (r["lang"], min(1.0, 2.0 * per_lang / r["excerpts"]))])
    drawn = known.filter(F.col("draw") < F.element_at(share, F.col("lang")) * (1 << 30)).distinct()
    turn = F.row_number().over(Window.partitionBy("lang").orderBy("draw", "text"))
    rows = drawn.withColumn("turn", turn).filter(F.col("turn") <= per_lang).orderBy("lang", "turn").collect()
    found: dict[str, list[bytes]] = {r["lang"]: [] for r in sizes}
    for row in rows:
        words = row["text"].lower().encode().translate(LETTERS_ONLY).split()
        found[row["lang"]].append(b" ".join(words))
    return {lang: b" ".join(parts)[:dictionary_bytes] for lang, parts in found.items() if any(parts)}


class Compressors:
    """One compressor per language, primed with its dictionary."""

    def __init__(self, dictionaries: dict[str, bytes], level: int = 6):
        plain = zstandard.ZstdCompressionParameters.from_level(
            level, write_content_size=False, write_checksum=False, write_dict_id=False
        )
        self.by_language = []
        for lang, content in dictionaries.items():
            known = zstandard.ZstdCompressionDict(content, dict_type=zstandard.DICT_TYPE_RAWCONTENT)
            known.precompute_compress(compression_params=plain)
            self.by_language.append((lang, zstandard.ZstdCompressor(dict_data=known, compression_params=plain)))

    def classify(self, text: str | None) -> tuple[str, float]:
        """The best language and by which share of bytes it beats the next."""
        totals = [0] * len(self.by_language)
        for piece in distinct_words(text):
            for i, (_, compressor) in enumerate(self.by_language):
                totals[i] += len(compressor.compress(piece))
        if not any(totals):
            return UNKNOWN, 0.0
        sizes = sorted((size, i) for i, size in enumerate(totals))
        margin = 1 - sizes[0][0] / sizes[1][0] if len(sizes) > 1 else 1.0
        return self.by_language[sizes[0][1]][0], margin


def identify_languages(
    docs: DataFrame,
    dictionaries: dict[str, bytes],
    least_margin: float = 0.002,
    text: str = "text",
) -> DataFrame:
    """One row per row of ``docs``: its columns and ``lang_pred, score, accepted``.

    ``score`` is the margin between the best and the second-best language as a
    share of the latter's bytes. Below ``least_margin`` the text is rejected:
    ``accepted`` is false, though the best guess stays. Texts that are NULL or
    have no letter are ``und``, with score 0, and rejected. Equal sizes go to
    the language that has more labelled rows. Columns of ``docs`` with one of
    the three new names, in either case, are replaced. Whole texts are read, without a shuffle.
    """
    new = {"lang_pred": pa.string(), "score": pa.float64(), "accepted": pa.bool_()}
    kept = [c for c in docs.columns if c.lower() not in new]

    def classify(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        compressors = Compressors(dictionaries)
        for batch in small_batches(batches):
            found = [compressors.classify(t) for t in column(batch, text)]
            rows = [(lang, score, lang != UNKNOWN and score >= least_margin) for lang, score in found]
            columns = [pa.array([r[i] for r in rows], kind) for i, kind in enumerate(new.values())]
            yield pa.RecordBatch.from_arrays([*batch.columns, *columns], [*batch.schema.names, *new])

    schema = docs.select(*[F.col(f"`{c}`") for c in kept]).schema.add("lang_pred", "string").add("score", "double").add("accepted", "boolean")
    return map_texts(docs.select(*[F.col(f"`{c}`") for c in kept]), classify, schema)
