from pyspark.sql import functions as F

from tidemark.llm import mixing


def fill_by_rounds(sizes, weights=(3, 1, 2), share=1.5, most=2):
    """Shares the total by weight, caps, and shares the excess again until none is above."""
    order = sorted(sizes, key=lambda s: (s is None, s or ""))
    weight = {s: weights[i % len(weights)] for i, s in enumerate(order)}
    target = dict.fromkeys(order, 0.0)
    left, open_ = share * sum(sizes.values()), set(order)
    while left > 1e-9 and open_:
        total = sum(weight[s] for s in open_)
        for s in open_:
            target[s] += left * weight[s] / total
        left = sum(max(0.0, target[s] - most * sizes[s]) for s in open_)
        for s in list(open_):
            if target[s] >= most * sizes[s]:
                target[s] = most * sizes[s]
                open_.discard(s)
    return target


def test_targets_equal_repeated_sharing(spark):
    for sizes in ({"a": 10, "b": 500, "c": 90, None: 40}, {"a": 7}, {"a": 0, "b": 3}, {"b": 1000, "a": 1, "c": 1, "d": 1, "é": 50}):
        rows = spark.createDataFrame(list(sizes.items()), "source string, source_size long")
        got = {r["source"]: r["target"] for r in mixing.source_targets(rows).collect()}
        expected = fill_by_rounds(sizes)
        assert got.keys() == expected.keys()
        assert all(abs(got[s] - expected[s]) < 1e-6 for s in got), (got, expected)


def test_mix_comes_near_its_targets(spark):
    docs = spark.range(6000).select(
        F.col("id").alias("doc_id"),
        F.expr("repeat('word ', cast(1 + id % 40 as int))").alias("text"),
        F.expr("case when id % 3 = 0 then 'hot' when id % 11 = 0 then null else concat('s', id % 5) end").alias("source"),
    )
    rows = mixing.mix_sources(docs).toPandas()
    assert len(rows) == 6000
    assert (rows["taken"] == rows["size"] * rows["repeats"]).all() and rows["repeats"].max() <= 2
    for _, own in rows.groupby("source", dropna=False):
        assert abs(own["taken"].sum() - own["target"].iloc[0]) <= 40
        assert own["source_size"].iloc[0] == own["size"].sum()
    again = mixing.mix_sources(docs.repartition(7)).toPandas()
    assert again.sort_values("doc_id")["taken"].tolist() == rows.sort_values("doc_id")["taken"].tolist()


def test_larger_budgets_keep_what_smaller_ones_took(spark):
    docs = spark.range(500).selectExpr("id as doc_id", "repeat('w ', 10) as text", "concat('s', id % 2) as source")
    small = {r["doc_id"] for r in mixing.mix_sources(docs, share=0.3).filter("taken > 0").collect()}
    large = {r["doc_id"] for r in mixing.mix_sources(docs, share=0.6).filter("taken > 0").collect()}
    assert small < large


def test_odd_rows(spark, odd_docs):
    rows = mixing.mix_sources(odd_docs).collect()
    assert len(rows) == 7
    assert {r["doc_id"]: r["size"] for r in rows} == {1: 4, 2: 0, 3: 0, 4: 6, 5: 3, None: 5}
    assert mixing.mix_sources(odd_docs.limit(0)).count() == 0
