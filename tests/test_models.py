"""Held-out accuracy of the learned price-jump detector."""

from pyspark.ml.evaluation import BinaryClassificationEvaluator
from pyspark.sql import functions as F

from tidemark import jobs
from tidemark.functions.ordered import with_neighbours
from tidemark.operators.models import DEFAULT_SPLIT, price_jump_model


def test_price_jump_model_held_out_auc(spark, data_dir):
    silver = jobs._silver(spark, str(data_dir / "sf0.01")).cache()
    scores = price_jump_model(silver)
    assert scores.count() == silver.count()
    assert scores.filter((F.col("score") < 0) | (F.col("score") > 1) | F.col("score").isNull()).count() == 0
    labels = silver.select("event_id", (F.col("anomaly_hint") == "price_jump").cast("double").alias("label"))
    held_out = scores.join(labels, "event_id").filter(F.col("event_time") >= F.lit(DEFAULT_SPLIT)).fillna(0.0, ["label"])
    auc = BinaryClassificationEvaluator(rawPredictionCol="score", labelCol="label").evaluate(held_out)
    assert auc >= 0.90


def test_models_clean_the_raw_table_once(spark, data_dir):
    """Results come from stored features, so reading them parses no message again."""
    for job in (jobs.price_jump_model, jobs.symbol_clusters):
        assert not [f for f in job(spark, str(data_dir / "sf0.001")).inputFiles() if "bronze_ticks" in f]


def test_neighbours_cross_buckets(spark):
    rows = [("a", 1, 10.0), ("a", 2, None), ("a", 11, 12.0), ("a", 35, 13.0), ("b", 5, 20.0)]
    ticks = spark.createDataFrame(rows, "symbol string, t int, price double")
    found = with_neighbours(ticks, ["symbol"], F.floor(F.col("t") / 10), [F.col("t")], "price").orderBy("symbol", "t")
    assert [tuple(r)[3:] for r in found.collect()] == [(None, None), (10.0, 12.0), (None, 13.0), (12.0, None), (None, None)]


def test_clusters_cover_every_symbol_once(spark, data_dir):
    out = jobs.symbol_clusters(spark, str(data_dir / "sf0.001"))
    silver_symbols = jobs._silver(spark, str(data_dir / "sf0.001")).select("symbol").distinct()
    assert out.count() == silver_symbols.count() == out.select("symbol").distinct().count()
    assert out.filter((F.col("cluster") < 0) | (F.col("cluster") > 3)).count() == 0


def test_volume_forecast_matches_brute_force(spark, data_dir):
    from tidemark.operators import kpis
    from tidemark.operators.models import volume_forecast

    minute = kpis.symbol_kpis(jobs._silver(spark, str(data_dir / "sf0.001"))).collect()
    forecast = {r.symbol: r.forecast_volume for r in volume_forecast(spark.createDataFrame(minute), 120).collect()}
    by_symbol = {}
    for r in minute:
        by_symbol.setdefault(r.symbol, []).append(r)
    for symbol, rows in by_symbol.items():
        last = max(r.window_start for r in rows)
        recent = sum(r.total_volume for r in rows if (last - r.window_start).total_seconds() < 120 * 60)
        assert abs(forecast[symbol] - recent / 120 * 60) < 1e-6
