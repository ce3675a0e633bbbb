"""Learned detectors, trained and applied with Spark ML.

``price_jump_model`` scores clean ticks for price jumps from price movement
alone, for feeds that send no labels. A jump moves one tick away from its
neighbours, so the features are the relative moves from the previous and to
the next tick of the same symbol and the smaller of the two (a jump has both
large; the tick after it has only the first). Neighbours come from the
bucketed previous-row scan, and the next tick is found by joining each tick
to the tick whose predecessor it is. A logistic regression is fitted on the
producer's labels before a split time; its gradient is aggregated across
executors, so training scales with the table.
"""

from __future__ import annotations

from datetime import datetime, timezone

from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import VectorAssembler
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tidemark.functions.columns import tick_order, utc_floor
from tidemark.functions.ordered import ORDER_BUCKET_SECONDS, with_neighbours
from tidemark.sources.tables import stored

DEFAULT_SPLIT = datetime(2026, 3, 5, tzinfo=timezone.utc)
JUMP_COLUMNS = ["event_id", "symbol", "event_time", "sequence_number", "price", "anomaly_hint"]
FEATURES = ["move_from_previous", "move_to_next", "smaller_move"]


def jump_features(silver: DataFrame, bucket_seconds: int = ORDER_BUCKET_SECONDS) -> DataFrame:
    """Per tick: relative moves from the previous and to the next tick of the
    same symbol (0 where there is no neighbour) and the smaller of the two."""
    ticks = silver.select(*JUMP_COLUMNS)
    joined = with_neighbours(ticks, ["symbol"], utc_floor("event_time", bucket_seconds), tick_order(), "price")

    def move(a: str, b: str):
        return F.coalesce(F.log1p(F.abs(F.col(a) / F.col(b) - 1) * 100), F.lit(0.0))

    return joined.withColumns(
        {
            "move_from_previous": move("price", "previous_price"),
            "move_to_next": move("price", "next_price"),
        }
    ).withColumn("smaller_move", F.least("move_from_previous", "move_to_next"))


def price_jump_model(silver: DataFrame, split: datetime = DEFAULT_SPLIT) -> DataFrame:
    """Scores every clean tick in [0, 1]; trains on ticks before ``split``
    with the label anomaly_hint = 'price_jump'."""
    ticks = stored(silver.select(*JUMP_COLUMNS), "jump-ticks")
    label = F.coalesce((F.col("anomaly_hint") == F.lit("price_jump")).cast("double"), F.lit(0.0)).alias("label")
    features = stored(jump_features(ticks).select("event_id", "symbol", "event_time", label, *FEATURES), "jump-features")
    assembled = VectorAssembler(inputCols=FEATURES, outputCol="features").transform(features)
    train = assembled.filter(F.col("event_time") < F.lit(split))
    model = LogisticRegression(maxIter=50, regParam=1e-4).fit(train)
    return features.select("event_id", "symbol", "event_time", logistic_score(model, FEATURES).alias("score"))


def logistic_score(model, columns: list[str]):
    """The fitted model's probability of the positive class as a plain column
    expression: the sigmoid of intercept plus weighted features. Scoring
    stays inside generated code and needs no model object on executors."""
    margin = F.lit(float(model.intercept))
    for name, weight in zip(columns, model.coefficients.toArray()):
        margin = margin + F.lit(float(weight)) * F.col(name)
    return F.lit(1.0) / (F.lit(1.0) + F.exp(-margin))


def symbol_profiles(silver: DataFrame, anomalies: DataFrame) -> DataFrame:
    """Per symbol: mean daily volume, mean daily notional, mean one-minute
    return volatility and the share of ticks with an anomaly (one row per
    symbol, built from per-day and per-minute aggregates)."""
    from tidemark.operators.kpis import daily_symbol_summary, ohlcv_bars, return_volatility

    daily = daily_symbol_summary(silver).groupBy("symbol").agg(
        F.avg("volume").alias("daily_volume"), F.avg("notional").alias("daily_notional")
    )
    vol = return_volatility(ohlcv_bars(silver)).groupBy("symbol").agg(
        F.coalesce(F.avg("volatility"), F.lit(0.0)).alias("volatility")
    )
    flagged = anomalies.select("event_id").distinct()
    rate = (
        silver.select("event_id", "symbol")
        .join(flagged.withColumn("_flag", F.lit(1)), "event_id", "left")
        .groupBy("symbol")
        .agg((F.count("_flag") / F.count(F.lit(1))).alias("anomaly_rate"))
    )
    return daily.join(vol, "symbol", "left").join(rate, "symbol", "left").fillna(0.0)


def symbol_clusters(profiles: DataFrame, k: int = 4, seed: int = 7, max_iter: int = 50) -> DataFrame:
    """Groups symbols into k clusters by their trading profile with k-means
    (log-scaled, standardised features; refined iteratively by Spark ML)."""
    from pyspark.ml import Pipeline
    from pyspark.ml.clustering import KMeans
    from pyspark.ml.feature import StandardScaler

    profiles = stored(profiles, "symbol-profiles")
    logged = profiles.select(
        "symbol",
        *[F.log1p(F.col(c)).alias(f"log_{c}") for c in ["daily_volume", "daily_notional"]],
        F.col("volatility"),
        F.col("anomaly_rate"),
    )
    inputs = ["log_daily_volume", "log_daily_notional", "volatility", "anomaly_rate"]
    pipeline = Pipeline(
        stages=[
            VectorAssembler(inputCols=inputs, outputCol="raw_features"),
            StandardScaler(inputCol="raw_features", outputCol="features", withMean=True, withStd=True),
            KMeans(k=k, seed=seed, maxIter=max_iter, featuresCol="features", predictionCol="cluster"),
        ]
    )
    fitted = pipeline.fit(logged).transform(logged).select("symbol", "cluster")
    return fitted.join(profiles, "symbol").select(
        "symbol", "cluster", "daily_volume", "daily_notional", "volatility", "anomaly_rate"
    )


def volume_forecast(kpis: DataFrame, lookback_minutes: int = 120) -> DataFrame:
    """Next-hour volume per symbol: the mean traded volume per minute over the
    symbol's last ``lookback_minutes`` minutes of KPI data (minutes without
    trades count as zero) times 60, starting at the hour after its last KPI."""
    last = kpis.groupBy("symbol").agg(F.max("window_start").alias("_last"))
    recent = kpis.join(last, "symbol").filter(
        F.col("window_start") > F.col("_last") - F.expr(f"INTERVAL {int(lookback_minutes)} MINUTES")
    )
    return recent.groupBy("symbol", "_last").agg(F.sum(F.col("total_volume").cast("double")).alias("_volume")).select(
        "symbol",
        utc_floor(F.col("_last") + F.expr("INTERVAL 1 HOUR"), 3600).alias("forecast_hour_start"),
        (F.col("_volume") / F.lit(float(lookback_minutes)) * 60).alias("forecast_volume"),
        F.col("_last").alias("based_on_minutes_to"),
    )
