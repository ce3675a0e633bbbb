"""An interpolated modified Kneser-Ney model of word pairs, and its scores.

The probability of a word after another is the discounted share of the pair,
plus what the discounts set free times the word's own probability, which counts
the different words that it follows. Discounts for pairs seen once, twice and
more often come from how many pairs were seen one to four times.

Spark counts words and pairs. The counts are stored as sorted arrays of numbers
in part files, which workers map into memory and search. A word's number is its
place among the sorted hashes of all words; a pair is its two numbers in one.
Pairs are dealt out by ranges, cut so that every range is expected to hold
equally many tokens: frequent first words are spread over several ranges.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from dataclasses import dataclass, field

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tidemark.llm.arrays import ArrayFile, open_array, save_array
from tidemark.llm.stages import column, id_type, map_texts, sized_batches, written
from tidemark.llm.text_hashes import text_word_hashes
from tidemark.sources.tables import new_workspace

#: Stands for the end of a text, and for what precedes its first word.
END = np.int64(0x5851F42D4C957F2D)
MOST_WORDS = 1 << 32


@dataclass
class WordPart:
    """A range of the sorted word hashes; ``first`` is the number of its first
    word and ``tokens_before`` counts the tokens of all earlier words."""

    low: int
    first: int
    tokens_before: int
    tokens: int
    words: ArrayFile
    before: ArrayFile
    follow: ArrayFile | None = None


@dataclass
class PairPart:
    low: int
    pairs: ArrayFile
    counts: ArrayFile


@dataclass
class PairModel:
    """Where the counts lie, and the totals over all of them."""

    tokens: int = 0
    vocabulary: int = 0
    words: list[WordPart] = field(default_factory=list)
    pairs: list[PairPart] = field(default_factory=list)
    pair_discounts: tuple[float, ...] = (0.0, 0.0, 0.0, 0.0)
    word_discounts: tuple[float, ...] = (0.0, 0.0, 0.0, 0.0)
    distinct_pairs: int = 0
    word_backoff: float = 1.0


def discounts(seen: list[int]) -> tuple[float, ...]:
    """What to take off a count of 0, 1, 2 and 3 or more, given how many entries
    were counted one to four times. Too few entries to tell give half a count."""
    one, two, three, four = seen
    if not (one and two and three and four):
        return 0.0, 0.5, 0.5, 0.5
    share = one / (one + 2 * two)
    estimates = (1 - 2 * share * two / one, 2 - 3 * share * three / two, 3 - 4 * share * four / three)
    return 0.0, *(min(max(d, 0.0), float(most)) for most, d in enumerate(estimates, 1))


def fit_pair_model(docs: DataFrame, text: str = "text", part_words: int = 1 << 20, part_tokens: int = 1 << 22) -> PairModel:
    """Counts the words and pairs of all ``docs``.

    A-Z count as a-z. NULL and empty texts hold one token, the end. An empty
    table gives a model without words. Only names of files and totals reach
    the driver. More than 4 billion different words raise ValueError, as a
    word's number has 32 bits.
    """
    texts = docs.select(F.col(text).alias("text"))
    folder = new_workspace(docs.sparkSession, "pair-model")
    model = _store_words(texts, folder, part_words)
    if model.words:
        _store_pairs(texts, model, folder, part_tokens)
        _store_followers(docs, model, folder)
    return model


def score_texts(docs: DataFrame, model: PairModel, doc_id: str = "doc_id", text: str = "text") -> DataFrame:
    """One row per document: ``doc_id, n_tokens`` (words and the end) ``,
    n_known`` (tokens that the model has seen) ``, base_score`` and ``score``.

    Scores are log10 probabilities of the whole text, by single words with one
    added to every count and by the pair model. NULL texts count as empty ones,
    repeated rows are scored each, an empty table gives no rows.
    """

    def score(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in sized_batches(batches):
            tokens, lengths = text_tokens(batch.column("text"))
            known = _find_words(tokens, model)
            base = np.log10((known.count + 1) / (model.tokens + model.vocabulary + 1))
            starts = np.cumsum(lengths) - lengths
            sums = [np.add.reduceat(v, starts) for v in ((known.count > 0).astype(np.int64), base, np.log10(_probabilities(known, model)))]
            yield pa.RecordBatch.from_arrays(
                [batch.column("doc_id"), *map(pa.array, (lengths, *sums))], ["doc_id", "n_tokens", "n_known", "base_score", "score"]
            )

    chosen = docs.select(F.col(doc_id).alias("doc_id"), F.col(text).alias("text"))
    return map_texts(chosen, score, f"doc_id {id_type(docs, doc_id)}, n_tokens long, n_known long, base_score double, score double")


def text_tokens(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of the words of all texts, each text followed by ``END``, and the
    number of tokens of each text. So ``END`` also precedes every first word."""
    words, n_words = text_word_hashes(texts)
    lengths = n_words + 1
    tokens = np.full(len(words) + len(lengths), END)
    is_word = np.ones(len(tokens), bool)
    is_word[np.cumsum(lengths) - 1] = False
    tokens[is_word] = words.view(np.int64)
    return tokens, lengths


@dataclass
class _Words:
    """What the model knows of each token; ``number`` is -1 for unseen words.
    ``follow`` counts its pairs seen once, twice and more often as first word,
    then its different predecessors."""

    number: np.ndarray
    count: np.ndarray
    follow: np.ndarray


def _find_words(tokens: np.ndarray, model: PairModel) -> _Words:
    words, back = np.unique(tokens, return_inverse=True)
    found = _Words(np.full(len(words), -1), np.zeros(len(words), np.int64), np.zeros((len(words), 4), np.uint32))
    for part, low, high in _by_part(words, model.words):
        own = open_array(*part.words)
        place = np.minimum(np.searchsorted(own, words[low:high]), len(own) - 1)
        hit = np.flatnonzero(own[place] == words[low:high])
        place, before = place[hit], open_array(*part.before)
        found.number[low + hit] = part.first + place
        found.count[low + hit] = before[place + 1] - before[place]
        if part.follow:
            found.follow[low + hit] = open_array(*part.follow).reshape(-1, 4)[place]
    return _Words(found.number[back], found.count[back], found.follow[back])


def _pair_keys(number: np.ndarray) -> np.ndarray:
    """Each token's number under that of the token before it. The first token
    follows the end of a text, as the last one is."""
    number = number.astype(np.uint64)
    return np.roll(number, 1) << np.uint64(32) | number


def _probabilities(known: _Words, model: PairModel) -> np.ndarray:
    """Each token's probability after the token before it."""
    preceded = known.follow[:, 3].astype(float)
    taken = np.array(model.word_discounts)[np.minimum(preceded, 3).astype(int)]
    alone = (preceded - taken) / max(model.distinct_pairs, 1) + model.word_backoff / (model.vocabulary + 1)
    total = np.roll(known.count, 1)
    both = np.flatnonzero((known.number >= 0) & (total > 0))
    keys, back = np.unique(_pair_keys(known.number)[both], return_inverse=True)
    counts = np.zeros(len(keys))
    for part, low, high in _by_part(keys, model.pairs):
        own = open_array(*part.pairs)
        place = np.minimum(np.searchsorted(own, keys[low:high]), len(own) - 1)
        counts[low:high] = np.where(own[place] == keys[low:high], open_array(*part.counts)[place], 0)
    seen = np.zeros(len(total))
    seen[both] = counts[back]
    cut = np.array(model.pair_discounts)
    freed = np.roll(known.follow[:, :3], 1, axis=0) @ cut[1:]
    paired = (seen - cut[np.minimum(seen, 3).astype(int)] + freed * alone) / np.maximum(total, 1)
    return np.where(total > 0, paired, alone)


def _by_part(keys: np.ndarray, parts: list) -> Iterator[tuple]:
    """The parts that may hold some of the sorted ``keys``, and which those are."""
    edges = np.searchsorted(keys, np.array([p.low for p in parts], keys.dtype)).tolist() + [len(keys)]
    return ((part, low, high) for part, low, high in zip(parts, edges, edges[1:]) if low < high)


def _bunches(arrays: Iterable[np.ndarray], size: int = 1 << 22) -> Iterator[np.ndarray]:
    """Joins arrays until they have ``size`` values together."""
    waiting, total = [], 0
    for array in arrays:
        waiting.append(array)
        total += len(array)
        if total >= size:
            yield np.concatenate(waiting)
            waiting, total = [], 0
    if waiting:
        yield np.concatenate(waiting)


def _store_words(texts: DataFrame, folder: str, part_words: int) -> PairModel:
    def count(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for tokens in _bunches(text_tokens(b.column("text"))[0] for b in sized_batches(batches)):
            yield pa.RecordBatch.from_arrays([*map(pa.array, np.unique(tokens, return_counts=True))], ["word", "n"])

    def save(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        whole = pa.Table.from_batches(list(batches), pa.schema({"word": pa.int64(), "n": pa.int64()}))
        if whole.num_rows:
            words, before = whole["word"].to_numpy(), np.cumsum(np.append(0, whole["n"].to_numpy()))
            files = [(f.path, f.kind, f.size) for f in (save_array(folder, words), save_array(folder, before))]
            yield pa.RecordBatch.from_pylist([{"low": int(words[0]), "tokens": int(before[-1]), "words": files[0][0], "before": files[1][0], "size": len(words)}])

    counted = written(texts.mapInArrow(count, "word long, n long").groupBy("word").agg(F.sum("n").alias("n")), "pair-model-words")
    parts = counted.repartitionByRange(counted.count() // part_words + 1, "word").sortWithinPartitions("word")
    saved = written(parts.mapInArrow(save, "low long, tokens long, words string, before string, size long"), "pair-model-word-files")
    model = PairModel()
    for row in saved.orderBy("low").collect():
        files = ArrayFile(row["words"], "<i8", row["size"]), ArrayFile(row["before"], "<i8", row["size"] + 1)
        model.words.append(WordPart(row["low"], model.vocabulary, model.tokens, row["tokens"], *files))
        model.vocabulary += row["size"]
        model.tokens += row["tokens"]
    if model.vocabulary >= MOST_WORDS:
        raise ValueError(f"{model.vocabulary} different words are more than a pair's numbers can tell apart")
    return model


def _word_at(model: PairModel, token: int) -> tuple[int, int, int]:
    """The number of the word that holds the ``token``-th place when all tokens
    are sorted, the tokens before that word, and how often it occurs."""
    part = next(p for p in reversed(model.words) if p.tokens_before <= token)
    before = open_array(*part.before)
    place = int(np.searchsorted(before, token - part.tokens_before, "right")) - 1
    return part.first + place, part.tokens_before + int(before[place]), int(before[place + 1] - before[place])


def _pair_ranges(model: PairModel, n: int) -> np.ndarray:
    """The first pair of each of ``n`` ranges that would hold equally many
    tokens if words followed each other at random."""
    lows = [0]
    for i in range(1, n):
        token = i * model.tokens // n
        word, before, count = _word_at(model, token)
        lows.append(word << 32 | _word_at(model, (token - before) * model.tokens // count)[0])
    return np.unique(np.array(lows, np.uint64))


def _store_pairs(texts: DataFrame, model: PairModel, folder: str, part_tokens: int) -> None:
    lows = _pair_ranges(model, model.tokens // part_tokens + 1)

    def count(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        tokens = (text_tokens(b.column("text"))[0] for b in sized_batches(batches))
        for keys in _bunches(_pair_keys(_find_words(t, model).number) for t in tokens):
            keys, counts = np.unique(keys, return_counts=True)
            yield _cut(keys, counts.astype(np.uint32), np.searchsorted(keys, lows))

    def merge(rows: pa.Table) -> pa.Table:
        keys, counts = _summed(rows, np.uint64)
        files = save_array(folder, keys), save_array(folder, counts.astype(np.float32))
        seen = np.bincount(np.minimum(counts, 5).astype(int), minlength=6)[1:5].tolist()
        return pa.table({"low": [rows["part"][0].as_py()], "pairs": [files[0].path], "counts": [files[1].path], "size": [len(keys)], "seen": [seen]})

    cut = texts.mapInArrow(count, "part int, keys binary, counts binary")
    saved = cut.groupBy("part").applyInArrow(merge, "low long, pairs string, counts string, size long, seen array<long>")
    rows = written(saved, "pair-model-pair-files").orderBy("low").collect()
    for row in rows:
        files = ArrayFile(row["pairs"], "<u8", row["size"]), ArrayFile(row["counts"], "<f4", row["size"])
        model.pairs.append(PairPart(int(lows[row["low"]]), *files))
    model.distinct_pairs = sum(row["size"] for row in rows)
    model.pair_discounts = discounts([sum(row["seen"][i] for row in rows) for i in range(4)])


def _store_followers(docs: DataFrame, model: PairModel, folder: str) -> None:
    """Adds each word's number of different neighbours to the model."""
    firsts = np.array([p.first for p in model.words], np.uint64)

    def count(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for i in column(batch, "id"):
                pairs, counts = open_array(*model.pairs[i].pairs), open_array(*model.pairs[i].counts)
                ahead = (pairs >> np.uint64(32)) * np.uint64(4) + np.minimum(counts, 3).astype(np.uint64) - np.uint64(1)
                after = (pairs & np.uint64(MOST_WORDS - 1)) * np.uint64(4) + np.uint64(3)
                keys, counts = np.unique(np.concatenate([ahead, after]), return_counts=True)
                yield _cut(keys, counts.astype(np.uint32), np.searchsorted(keys, firsts * np.uint64(4)))

    def save(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        open_part, sums = None, np.empty(0, np.uint32)
        for batch in batches:
            for part, keys, counts in zip(*(column(batch, c) for c in ("part", "keys", "counts"))):
                if part != open_part:
                    yield from _followers(open_part, sums, folder)
                    open_part, sums = part, np.zeros(4 * model.words[part].words.size, np.uint32)
                sums[np.frombuffer(keys, np.uint64) - np.uint64(4 * model.words[part].first)] += np.frombuffer(counts, np.uint32)
        yield from _followers(open_part, sums, folder)

    parts = docs.sparkSession.range(0, len(model.pairs), numPartitions=len(model.pairs))
    cut = parts.mapInArrow(count, "part int, keys binary, counts binary")
    sorted_parts = cut.repartition(len(model.words), "part").sortWithinPartitions("part")
    rows = written(sorted_parts.mapInArrow(save, "part int, follow string, seen array<long>"), "pair-model-followers").collect()
    for row in rows:
        part = model.words[row["part"]]
        part.follow = ArrayFile(row["follow"], "<u4", 4 * part.words.size)
    seen = [sum(row["seen"][i] for row in rows) for i in range(4)]
    cut_off = model.word_discounts = discounts(seen)
    more = model.vocabulary - seen[0] - seen[1]
    model.word_backoff = (cut_off[1] * seen[0] + cut_off[2] * seen[1] + cut_off[3] * more) / model.distinct_pairs


def _followers(part: int | None, sums: np.ndarray, folder: str) -> Iterator[pa.RecordBatch]:
    if part is not None:
        seen = np.bincount(np.minimum(sums[3::4], 5), minlength=6)[1:5].tolist()
        row = {"part": part, "follow": save_array(folder, sums).path, "seen": seen}
        yield pa.RecordBatch.from_pylist([row], pa.schema({"part": pa.int32(), "follow": pa.string(), "seen": pa.list_(pa.int64())}))


def _cut(keys: np.ndarray, counts: np.ndarray, edges: np.ndarray) -> pa.RecordBatch:
    """One row for each range between ``edges`` that has keys."""
    ends = np.append(edges[1:], len(keys))
    full = np.flatnonzero(ends > edges)
    columns = [[a[edges[i] : ends[i]].tobytes() for i in full] for a in (keys, counts)]
    return pa.RecordBatch.from_arrays([pa.array(full, pa.int32()), *(pa.array(c, pa.binary()) for c in columns)], ["part", "keys", "counts"])


def _summed(rows: pa.Table, kind: type) -> tuple[np.ndarray, np.ndarray]:
    """Distinct keys of all rows in order, and their counts added up."""
    keys = np.concatenate([np.frombuffer(k, kind) for k in rows["keys"].to_pylist()])
    counts = np.concatenate([np.frombuffer(c, np.uint32) for c in rows["counts"].to_pylist()])
    order = np.argsort(keys, kind="stable")
    keys = keys[order]
    first = np.flatnonzero(np.append(True, keys[1:] != keys[:-1]))
    return keys[first], np.add.reduceat(counts[order].astype(np.int64), first)
