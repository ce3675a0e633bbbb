import random

import numpy as np

from tidemark.llm import decontamination


def test_copies_and_paraphrases_are_found_and_clean_texts_left(spark):
    rng = random.Random(9)
    common = [f"c{i}" for i in range(40)]
    word = lambda: rng.choice(common) if rng.random() < 0.5 else f"r{rng.randrange(4000)}"
    items = [(i, " ".join(word() for _ in range(rng.choice([15, 30, 50, 230])))) for i in range(30)]
    docs, expected = [], {}
    for i in range(400):
        words = [word() for _ in range(rng.choice([5, 60, 300, 900]))]
        if i % 8 == 0:
            number, text = items[i // 8 % 30]
            own = text.upper().split()
            if i % 16 == 0:
                own = [w for w in own if rng.random() > 0.1]
            at = rng.randrange(len(words))
            words[at:at] = own
            expected[i] = number
        docs.append((i, " ".join(words), "old"))
    docs += [(1000, None, "old"), (1001, "", "old")]
    frame = spark.createDataFrame(docs, "doc_id long, text string, leaks string")
    benchmark = spark.createDataFrame([*items, (77, None), (78, "")], "item_id long, text string")
    for block in (256, 16):
        rows = decontamination.with_leaks(frame, benchmark, block_items=block).collect()
        assert len(rows) == len(docs)
        assert {r["doc_id"]: {x["item_id"] for x in r["leaks"]} for r in rows if r["leaks"]} == {d: {i} for d, i in expected.items()}


def test_long_items_are_searched_to_their_last_word(spark):
    items = {n: [f"i{n}w{k}" for k in range(n)] for n in (97, 120, 144, 250)}
    quotes = [(n, " ".join(["other"] * 200 + words[int(n * 0.46) :] + ["other"] * 200)) for n, words in items.items()]
    # More than half of the item, but not its end.
    quotes += [(-n, " ".join(items[n][int(n * 0.25) : int(n * 0.78)])) for n in (97, 120)]
    # Many other documents, so that a quote hardly makes its words less rare.
    docs = spark.createDataFrame(quotes + [(1000 + i, "other") for i in range(3000)], "doc_id long, text string")
    benchmark = spark.createDataFrame([(n, " ".join(words)) for n, words in items.items()], "item_id long, text string")
    rows = decontamination.with_leaks(docs, benchmark).filter("doc_id < 1000").collect()
    assert {r["doc_id"]: [x["item_id"] for x in r["leaks"]] for r in rows} == {n: [n] if n > 0 else [] for n, _ in quotes}


def test_items_that_many_documents_hold_are_found_among_rare_words(spark):
    rng = random.Random(4)
    items = [[f"i{n}w{k}" for k in range(20)] for n in range(40)]
    rare = [w for item in items[1:] for w in item]
    docs = [(i, " ".join(rng.sample(rare, 30) + items[0] + rng.sample(rare, 30) if i % 3 == 0 else ["other"] * 50)) for i in range(600)]
    docs += [(i, "other") for i in range(600, 20_000)] + [(i, " ".join(items[0])) for i in range(20_000, 30_000)]
    benchmark = spark.createDataFrame([(n, " ".join(words)) for n, words in enumerate(items)], "item_id long, text string")
    found = decontamination.with_leaks(spark.createDataFrame(docs, "doc_id long, text string"), benchmark)
    rows = found.filter("doc_id < 600 and exists(leaks, x -> x.item_id = 0)").collect()
    assert sorted(r["doc_id"] for r in rows) == list(range(0, 600, 3))


def test_passages_that_no_item_can_match_are_not_compared_with_items(spark, monkeypatch):
    # The item of one word makes a single word enough to be compared.
    items = [[b"alone"], *([f"i{n}w{k}".encode() for k in range(30)] for n in range(5))]
    docs = spark.createDataFrame([("other",)] * 1000, "text string")
    pieces = [piece for n, words in enumerate(items) for piece in decontamination.pieces_of(n, words)]
    space = decontamination.fit_space(docs, pieces, 256, 0.005, 0.25, 0.25)
    compared, sums = [], decontamination._sums
    monkeypatch.setattr(decontamination, "_sums", lambda *args: compared.append(len(args[-1])) or sums(*args))
    texts = [[b"other", words[3], b"other"] for words in items[1:]]
    assert decontamination.leaks_in(texts, space, 0.5, 0.7) == [[]] * 5 and not compared
    found = decontamination.leaks_in([*texts, [b"other", b"alone"], items[2]], space, 0.5, 0.7)
    assert [[leak["item_id"] for leak in leaks] for leaks in found] == [[]] * 5 + [[0], [2]] and compared == [31]


def test_empty_inputs(spark, odd_docs):
    benchmark = spark.createDataFrame([(1, "some benchmark question and its answer")], "item_id long, text string")
    assert decontamination.with_leaks(odd_docs, benchmark.limit(0)).filter("size(leaks) = 0").count() == 7
    assert decontamination.with_leaks(odd_docs.limit(0), benchmark).count() == 0


def test_one_pass_basis_spans_the_leading_singular_vectors():
    rng = np.random.default_rng(3)
    columns = {f"w{i}".encode(): i for i in range(60)}
    texts = [[f"w{int(x)}".encode() for x in rng.normal(10 * (i % 3) + 10, 2, 40)] for i in range(80)]
    p = decontamination.passages_of(texts, columns, np.ones(60, np.float32))
    matrix = np.zeros((p.rows.max() + 1, 60))
    matrix[p.rows, p.columns] = p.weights
    test = np.linalg.qr(rng.standard_normal((60, 20)))[0].astype(np.float32)
    sketch = np.zeros((60, 20))
    decontamination.add_to_sketch(sketch, p, test)
    assert np.allclose(sketch, matrix.T @ matrix @ test, rtol=1e-3, atol=1e-2)
    leading = np.linalg.svd(matrix)[2][:3]
    basis = decontamination.latent_basis(sketch, test)
    assert np.linalg.norm(leading @ basis, axis=1).min() > 0.99


def test_common_share():
    rarity = {b"a": 1.0, b"b": 2.0, b"c": 3.0}
    assert decontamination.common_share([b"a", b"b", b"c"], [b"x", b"a", b"c", b"b"], rarity) == 4 / 6
    assert decontamination.common_share([b"a", b"a"], [b"a"], rarity) == 0.5
    assert decontamination.common_share([b"a"], [], rarity) == 0
