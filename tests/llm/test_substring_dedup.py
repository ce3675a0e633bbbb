import random

import pytest

from tidemark.llm import substring_dedup
from tidemark.llm.words import split_words, window_hashes, word_hashes


def by_definition(docs, window):
    """Removes covered words by comparing every window with all earlier documents."""
    first = {}
    for doc_id, text in docs:
        words = (text or "").encode().split()
        for i in range(len(words) - window + 1):
            key = tuple(words[i : i + window])
            first[key] = min(doc_id, first.get(key, doc_id))
    result = {}
    for doc_id, text in docs:
        words = (text or "").encode().split()
        gone = set()
        for i in range(len(words) - window + 1):
            if first[tuple(words[i : i + window])] < doc_id:
                gone.update(range(i, i + window))
        result[doc_id] = (len(words), len(gone), b" ".join(w for i, w in enumerate(words) if i not in gone).decode())
    return result


def corpus(seed, window):
    rng = random.Random(seed)
    fresh = lambda n: [f"w{rng.randrange(300)}" for _ in range(n)]
    passages = [fresh(rng.choice([window - 1, window, window + 3, 3 * window])) for _ in range(6)]
    docs = []
    for doc_id in rng.sample(range(1000), 120):
        words = []
        for _ in range(rng.randrange(5)):
            words += fresh(rng.randrange(window)) if rng.random() < 0.5 else rng.choice(passages)
        docs.append((doc_id, rng.choice([" ", "\n", " \t"]).join(words)))
    docs += [(2000, docs[0][1]), (2001, docs[0][1]), (2002, "ha " * 200), (2003, "ha " * 70), (2004, None), (2005, "")]
    return docs


@pytest.mark.parametrize("window", [6, 50])
def test_removal_equals_its_definition(spark, window):
    docs = corpus(window, window)
    frame = spark.createDataFrame(docs, "doc_id long, text string").repartition(4)
    rows = substring_dedup.remove_repeats(frame, window, group_chars=3000).collect()
    assert {r["doc_id"]: tuple(r)[1:] for r in rows} == by_definition(docs, window)
    assert len(rows) == len(docs)


def test_odd_rows(spark, odd_docs):
    rows = substring_dedup.remove_repeats(odd_docs).collect()
    assert len(rows) == 7 and not any(r["n_removed"] for r in rows)
    assert substring_dedup.remove_repeats(odd_docs.limit(0)).count() == 0


def test_window_hashes_depend_on_the_words_alone():
    words = split_words("a b c a b c d " * 50)
    hashes = window_hashes(word_hashes(words), 5)
    seen = {}
    for i, value in enumerate(hashes.tolist()):
        assert seen.setdefault(tuple(words[i : i + 5]), value) == value
    assert len(set(seen.values())) == len(seen) == 7
