import hashlib
import random
import re

import pytest
from pyspark.sql import functions as F

from tidemark.llm import fill_in_middle as fim

TOKEN = re.compile(r"[\x20\x09-\x0D]*[^\x20\x09-\x0D]+|[\x20\x09-\x0D]+")


def expected(doc_id, text):
    text = text or ""
    tokens = TOKEN.findall(text)
    digest = hashlib.sha256(f"42:{'' if doc_id is None else doc_id}".encode()).hexdigest()
    h = [int(digest[i : i + 8], 16) for i in range(0, 32, 8)]
    if not text or any(m in text for m in ("<P>", "<S>", "<M>")) or h[2] % 100 >= 50:
        return len(tokens), "plain", None, None, text
    a, b = sorted((h[0] % (len(tokens) + 1), h[1] % (len(tokens) + 1)))
    prefix, middle, suffix = ("".join(t) for t in (tokens[:a], tokens[a:b], tokens[b:]))
    if h[3] % 100 < 80:
        return len(tokens), "spm", len(prefix), len(middle), f"<S>{suffix}<P>{prefix}<M>{middle}"
    return len(tokens), "psm", len(prefix), len(middle), f"<P>{prefix}<S>{suffix}<M>{middle}"


@pytest.mark.parametrize("values", [[], [5], list(range(3, 60_000)), list(range(0, 60_000, 2)), list(range(0, 65_536, 40))])
def test_every_kind_of_container_finds_its_values(values):
    offsets = fim.OffsetSet([fim.np.array(values, int), fim.np.array([1, 65_535])])
    values = values + [fim.CONTAINER + 1, fim.CONTAINER + 65_535]
    assert len(offsets) == len(values)
    assert [offsets.select(i) for i in range(0, len(values), 97)] == values[::97]
    assert offsets.select(len(values) - 1) == values[-1]


def test_cuts_lie_between_tokens():
    draw = random.Random(1)
    texts = ["".join(draw.choice(" \n abé😀") for _ in range(n % 50)) for n in range(1000)] + ["ab " * 50_000, "x" * 131_072, " " * 65_536]
    for text in texts:
        ends = [0]
        for token in TOKEN.findall(text):
            ends.append(ends[-1] + len(token))
        cuts = fim.cut_offsets(text)
        assert len(cuts) == len(ends)
        assert all(cuts.select(i) == ends[i] for i in range(0, len(ends), 1 + len(ends) // 100))


def test_texts_are_rearranged_by_their_hash_and_can_be_restored(spark, odd_docs):
    # Made-up texts, some of which hold a marker or parts of one.
    made = [(i, f" word {i}  naïve\n<P end <S" * (i % 7) + ("<M>" if i % 11 == 0 else "")) for i in range(100, 300)]
    docs = odd_docs.select("doc_id", "text").union(spark.createDataFrame(made, "doc_id long, text string"))
    found = fim.fill_in_middle(docs.withColumn("form", F.lit(1)).withColumn("h1", F.lit(1)))
    rows = found.withColumn("restored", fim.restored_text(F.col("output"), F.col("form"))).collect()
    wanted = sorted((str(r["doc_id"]), r["text"] or "", *map(str, expected(r["doc_id"], r["text"]))) for r in docs.collect())
    assert sorted((str(r["doc_id"]), r["restored"], *(str(r[c]) for c in ("n", "form", "prefix_chars", "middle_chars", "output"))) for r in rows) == wanted
    assert {r["form"] for r in rows} == {"plain", "psm", "spm"}
    assert fim.fill_in_middle(docs.limit(0)).count() == 0
