"""Incremental merges against full rebuilds, estimates against exact values,
and the bucketed ordered scans against a plain per-symbol window."""

import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F

from tidemark import jobs
from tidemark.functions.ordered import with_previous
from tidemark.operators import clean, quality


@pytest.fixture(scope="module")
def source(data_dir):
    return str(data_dir / "sf0.01")


def test_distinct_estimate_within_bound(spark, source):
    raw = jobs.raw_ticks(spark, source)
    est = quality.approx_distinct_ids(raw)
    valid = clean.valid_ticks(clean.typed_with_payload(raw))
    from tidemark.functions.columns import utc_date
    exact = valid.groupBy(utc_date("event_time").alias("trade_date"), "symbol").agg(F.count_distinct("event_id").alias("exact"))
    bad = est.join(exact, ["trade_date", "symbol"]).filter(
        F.abs(F.col("approx_distinct_ids") - F.col("exact")) > F.greatest(F.col("exact") * 0.05, F.lit(2))
    )
    assert bad.count() == 0


def test_delay_quantiles_are_ranked_values(spark, source):
    silver = jobs._silver(spark, source)
    est = quality.approx_delay_quantiles(silver)
    w = Window.partitionBy("symbol", "source_type").orderBy("event_delay_seconds")
    ranks = silver.select("symbol", "source_type", "event_delay_seconds").withColumns(
        {"lo": F.rank().over(w), "hi": F.count(F.lit(1)).over(w), "n": F.count(F.lit(1)).over(Window.partitionBy("symbol", "source_type"))}
    ).groupBy("symbol", "source_type", "event_delay_seconds").agg(F.min("lo").alias("lo"), F.max("hi").alias("hi"), F.max("n").alias("n"))
    for col, q in [("p50_delay", 0.5), ("p95_delay", 0.95), ("p99_delay", 0.99)]:
        joined = est.join(ranks, ["symbol", "source_type"]).filter(F.col("event_delay_seconds") == F.col(col))
        ok = joined.filter(
            (F.col("hi") / F.col("n") >= q - 0.01 - 1 / F.col("n")) & (F.col("lo") / F.col("n") <= q + 0.01 + 1 / F.col("n"))
        )
        assert ok.select("symbol", "source_type").distinct().count() == est.count(), col
    assert est.filter((F.col("p50_delay") > F.col("p95_delay")) | (F.col("p95_delay") > F.col("p99_delay"))).count() == 0


def test_bucketed_previous_equals_plain_window(spark, source):
    silver = jobs._silver(spark, source).select("event_id", "symbol", "event_time", "sequence_number", "price")
    order = [F.col("event_time"), F.coalesce(F.col("sequence_number"), F.lit(-1)), F.col("event_id")]
    bucketed = with_previous(silver, ["symbol"], F.floor(F.unix_seconds("event_time") / 600), order, ["price"])
    plain = silver.withColumn("previous_price", F.lag("price").over(Window.partitionBy("symbol").orderBy(*order)))
    assert bucketed.exceptAll(plain).count() == 0 and plain.exceptAll(bucketed).count() == 0
