import math
from collections import Counter, defaultdict

import pyarrow as pa
import pytest

from tidemark.llm import ngram_model, text_hashes

END = None


def tokens(text):
    return (text or "").encode().lower().split() + [END]  # bytes: only A-Z change


def reference_scores(training, texts):
    """The same model, worked out with dictionaries."""
    pairs = Counter((a, b) for t in training for a, b in zip([END, *tokens(t)], tokens(t)))
    words, before = Counter(), defaultdict(int)
    for (_, b), n in pairs.items():
        words[b] += n
        before[b] += 1
    n, v = sum(words.values()), len(words)

    def cuts(counts):
        one, two, three, four = (sum(c == k for c in counts) for k in (1, 2, 3, 4))
        if not (one and two and three and four):
            return [0, 0.5, 0.5, 0.5]
        y = one / (one + 2 * two)
        return [0, *(min(max(d, 0), k) for k, d in enumerate((1 - 2 * y * two / one, 2 - 3 * y * three / two, 3 - 4 * y * four / three), 1))]

    pair_cut, word_cut = cuts(pairs.values()), cuts(before.values())
    freed_words = sum(word_cut[min(c, 3)] for c in before.values()) / max(len(pairs), 1) if pairs else 1
    freed = defaultdict(float)
    for (a, _), c in pairs.items():
        freed[a] += pair_cut[min(c, 3)]

    def probability(a, b):
        alone = max(before.get(b, 0) - word_cut[min(before.get(b, 0), 3)], 0) / max(len(pairs), 1) + freed_words / (v + 1)
        if not words.get(a):
            return alone
        c = pairs.get((a, b), 0)
        return (c - pair_cut[min(c, 3)] + freed[a] * alone) / words[a]

    for a in [*words, b"never seen"]:
        assert sum(probability(a, b) for b in [*words, b"never seen"]) == pytest.approx(1)
    return [
        (
            len(tokens(t)),
            sum(w in words for w in tokens(t)),
            sum(math.log10((words[w] + 1) / (n + v + 1)) for w in tokens(t)),
            sum(math.log10(probability(a, b)) for a, b in zip([END, *tokens(t)], tokens(t))),
        )
        for t in texts
    ]


TEXTS = ["the cat sat on the mat", "The cat ate the rat", "a rat sat on a cat and the rat ate", "the the the the", "", None, "  on\tthe\nmat ", "éa ÉA x" * 9]


@pytest.mark.parametrize("sizes", [{}, {"part_words": 3, "part_tokens": 5}])
def test_scores_equal_a_plain_model(spark, sizes):
    docs = spark.createDataFrame([(i, t, 1) for i, t in enumerate(TEXTS * 3 + ["unseen words sat on the unseen mat"])], "doc_id long, text string, n_tokens long")
    training = docs.filter("doc_id < 24").repartition(3)
    model = ngram_model.fit_pair_model(training, **sizes)
    found = {r["doc_id"]: tuple(r)[1:] for r in ngram_model.score_texts(docs, model).collect()}
    texts = [r["text"] for r in docs.orderBy("doc_id").collect()]
    for i, wanted in enumerate(reference_scores(texts[:24], texts)):
        assert found[i] == pytest.approx(wanted), texts[i]


def test_model_without_texts_and_empty_tables(spark, odd_docs):
    nothing = odd_docs.limit(0)
    model = ngram_model.fit_pair_model(nothing)
    scores = ngram_model.score_texts(odd_docs, model)
    assert scores.count() == odd_docs.count()
    assert all(r["score"] == 0 and r["n_known"] == 0 for r in scores.collect())
    assert ngram_model.score_texts(nothing, ngram_model.fit_pair_model(odd_docs)).count() == 0


def test_held_out_texts_are_likelier_than_by_single_words(spark, data_dir):
    docs = spark.read.parquet(str(data_dir / "sf0.01" / "documents.parquet"))
    model = ngram_model.fit_pair_model(docs.filter("doc_id % 5 <> 0"))
    base, score = ngram_model.score_texts(docs.filter("doc_id % 5 = 0"), model).selectExpr("sum(base_score)", "sum(score)").first()
    assert score > 0.95 * base


def test_word_hashes_follow_the_words_alone(monkeypatch):
    monkeypatch.setattr(text_hashes, "SEGMENT", 8)
    text_hashes._powers.cache_clear()
    texts = ["Ab  c", "", None, "  ", "ab c\nAB", "é x", "x" * 50 + " ab", "ab"]
    hashes, lengths = text_hashes.text_word_hashes(pa.array(texts))
    text_hashes._powers.cache_clear()
    words = [w.lower() for t in texts for w in (t or "").split()]
    assert lengths.tolist() == [len((t or "").split()) for t in texts]
    assert len(set(zip(words, hashes))) == len(set(words)) == len(set(hashes))
