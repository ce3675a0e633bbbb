"""The pipeline over a small corpus made up for the test."""

import random

import corpus_pipeline


def test_each_stage_does_its_part(spark, tmp_path):
    rng = random.Random(10)
    stems = {"en": ["the", "and", "thing", "tion", "over", "with"], "de": ["der", "und", "schaft", "keit", "über", "mit"]}
    speak = lambda lang, n: " ".join("".join(rng.choices(stems[lang], k=rng.choice([1, 2, 3]))) for _ in range(n))
    docs = [(i, speak("en" if i % 3 else "de", 80), "en" if i % 3 else "de", f"s{i % 4}", 0) for i in range(300)]
    item = " ".join(f"question{i}" for i in range(20))
    copy, leak = docs[5][1] + " end", docs[6][1] + " " + item
    docs += [(400, copy, "en", "s0", 0), (401, docs[7][1], None, "s1", 0), (402, leak + " " + speak("en", 90), "en", "s2", 0)]
    docs += [(403, "12345 !!", "en", "s1", 0), (404, None, None, None, None)]
    schema = "doc_id long, text string, lang string, source string, n_chars long"
    spark.createDataFrame(docs, schema).write.parquet(str(tmp_path / "documents.parquet"))
    spark.createDataFrame([(1, item)], "item_id long, text string").write.parquet(str(tmp_path / "benchmark.parquet"))
    rows = spark.read.parquet(str(tmp_path / "documents.parquet"))
    left = []
    for _, stage in corpus_pipeline.STAGES[:3]:
        rows = stage(spark, rows, str(tmp_path))
        assert rows.columns == ["doc_id", "text", "lang", "source", "n_chars"]
        left.append({r["doc_id"] for r in rows.collect()})
    whole = set(range(300))
    assert left == [whole | {400, 401, 402}, whole | {402}, whole]
    mixed = corpus_pipeline.mix_to_weights(spark, rows, str(tmp_path))
    words = sum(len(r["text"].split()) for r in mixed.collect())
    assert abs(words - 1.5 * 300 * 80) <= 4 * 80
    assert corpus_pipeline.run(spark, str(tmp_path)).count() == mixed.count()
