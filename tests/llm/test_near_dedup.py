import random

import numpy as np

from tidemark.llm import near_dedup
from tidemark.llm.graphs import connected_components


def roots(edges, nodes):
    root = {n: n for n in nodes}

    def find(n):
        while root[n] != n:
            n = root[n]
        return n

    for a, b in edges:
        a, b = sorted((find(a), find(b)))
        root[b] = a
    return {n: find(n) for n in nodes}


def test_components_equal_union_find(spark):
    rng = random.Random(2)
    edges = [(rng.randrange(400), rng.randrange(400)) for _ in range(170)] + [(i, i + 1) for i in range(500, 560)]
    edges += [(700, i) for i in range(701, 760)]
    nodes = {n for a, b in edges if a != b for n in (a, b)}
    rows = connected_components(spark.createDataFrame(edges, "a long, b long")).collect()
    assert len(rows) == len(nodes)
    assert {r["node"]: r["root"] for r in rows} == roots([e for e in edges if e[0] != e[1]], nodes)


def test_registers_agree_as_often_as_probability_jaccard():
    rng = np.random.default_rng(1)
    items = rng.integers(1, 1 << 62, 300, dtype=np.uint64)
    a, b = items[:250], items[50:]
    wa, wb = rng.integers(1, 5, 250).astype(float), rng.integers(1, 5, 250).astype(float)
    x, y = dict(zip(a.tolist(), wa)), dict(zip(b.tolist(), wb))
    union = x.keys() | y.keys()
    expected = sum(
        1 / sum(max(x.get(j, 0) / x[i], y.get(j, 0) / y[i]) for j in union) for i in x.keys() & y.keys()
    )
    rows = near_dedup.prob_minhash([a, b], [wa, wb], 20_000)
    assert abs((rows[0] == rows[1]).mean() - expected) < 0.02


def edited(words, rng, share):
    return [f"e{rng.randrange(10**6)}" if rng.random() < share else w for w in words]


def test_classes_equal_all_pairs(spark):
    rng = random.Random(7)
    texts = []
    for _ in range(12):
        base = [f"w{rng.randrange(5000)}" for _ in range(rng.choice([30, 120, 300]))]
        texts += [" ".join(edited(base, rng, rng.choice([0, 0.005, 0.01, 0.02, 0.05]))) for _ in range(rng.choice([1, 2, 25]))]
    texts += ["ha " * 90, "ha " * 60, "one two", "one two", "two one", "", None]
    docs = [(i * 3, t) for i, t in enumerate(texts)]
    sets = {i: set(near_dedup.shingles(t)[0].tolist()) for i, t in docs}
    alike = [(a, b) for a in sets for b in sets if a < b and sets[a] and len(sets[a] & sets[b]) >= 0.8 * len(sets[a] | sets[b])]
    frame = spark.createDataFrame(docs, "doc_id long, text string")
    for block in (4000, 7):
        rows = near_dedup.near_duplicates(frame, block_docs=block).collect()
        assert {r["doc_id"]: r["class_id"] for r in rows} == roots(alike, sets)


def test_repeated_passages_do_not_hide_duplicates(spark):
    rng = random.Random(3)
    docs = []
    for i in range(20):
        passage, rest = (" ".join(f"w{rng.randrange(10**6)}" for _ in range(n)) + " " for n in (80, 160))
        docs += [(2 * i, passage * 2 + rest), (2 * i + 1, passage * 300 + rest)]
    rows = near_dedup.near_duplicates(spark.createDataFrame(docs, "doc_id long, text string")).collect()
    assert {r["doc_id"]: r["class_id"] for r in rows} == {i: i - i % 2 for i, _ in docs}


def test_odd_rows(spark, odd_docs):
    rows = near_dedup.near_duplicates(odd_docs).collect()
    assert len(rows) == 7 and all(r["doc_id"] == r["class_id"] for r in rows)
    assert near_dedup.near_duplicates(odd_docs.limit(0)).count() == 0


def test_large_clusters_cost_work_in_line_with_their_size(spark):
    # Ten blocks of one class, and three members outside it.
    rows = [(1, i, 10, i % 10, 1) for i in range(1000)] + [(1, i, 10, i % 10, i) for i in (2000, 2001, 2002)] + [(5, i, 10, i % 10, 5) for i in range(3000, 4000)]
    members = spark.createDataFrame(rows, "root long, node long, blocks int, own int, class long")
    left = near_dedup._outsiders(members, 4000).collect()
    assert sum(len(r["partners"]) for r in left) == 1000 * 1 + 3 * 10
    assert {r["root"] for r in left} == {1}


def test_near_copies_beyond_one_block_are_one_class(spark):
    rng = random.Random(5)
    base = [f"w{rng.randrange(10**6)}" for _ in range(400)]
    copies = [(i, " ".join(edited(base, rng, 0.01))) for i in range(300)]
    far = [(i, " ".join(edited(base, rng, 0.06))) for i in range(300, 330)]
    frame = spark.createDataFrame(copies + far, "doc_id long, text string")
    sets = {i: set(near_dedup.shingles(t)[0].tolist()) for i, t in copies + far}
    alike = [(a, b) for a in sets for b in sets if a < b and len(sets[a] & sets[b]) >= 0.8 * len(sets[a] | sets[b])]
    found = {r["doc_id"]: r["class_id"] for r in near_dedup.near_duplicates(frame, block_bytes=100_000).collect()}
    assert found == roots(alike, sets)
