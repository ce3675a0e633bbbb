"""Rule-based anomaly alerts over clean ticks.

Four rules, each inclusive, and a NULL operand never fires:

* ``volume_spike``  volume >= threshold (severity high)
* ``wide_spread``   spread / trade price >= threshold, in doubles (medium)
* ``delayed_event`` event_delay_seconds >= threshold (medium)
* ``price_jump``    the producer labelled the tick ``price_jump`` (high); the
  label is echoed, no prices are compared

``detect_anomalies`` evaluates all four in one scan: each tick yields an array
of the alerts it meets, flattened with ``inline``. The union of four filtered
scans would read the clean table four times.
"""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tidemark.functions.columns import clock, tick_order, utc_floor
from tidemark.functions.ordered import ORDER_BUCKET_SECONDS, with_previous
from tidemark.schemas import (
    ALERT_COLUMNS,
    ANOMALY_COLUMNS,
    DELAY_THRESHOLD_SECONDS,
    SPREAD_RATIO_THRESHOLD,
    VOLUME_SPIKE_THRESHOLD,
)

ANOMALY_TYPES = ["volume_spike", "wide_spread", "delayed_event", "price_jump"]


def _alert(kind: str, observed: Column, threshold: float | None, severity: str) -> Column:
    return F.struct(
        F.col("event_id"),
        F.col("symbol"),
        F.col("event_time"),
        F.lit(kind).alias("anomaly_type"),
        observed.cast("double").alias("observed_value"),
        F.lit(threshold).cast("double").alias("threshold"),
        F.lit(severity).alias("severity"),
        F.col("anomaly_hint"),
    )


def spread_ratio() -> Column:
    return F.try_divide(F.col("spread"), F.col("price"))


def _rules(volume_threshold: float, spread_threshold: float, delay_threshold: float):
    return [
        (
            F.col("volume") >= F.lit(float(volume_threshold)),
            _alert("volume_spike", F.col("volume"), float(volume_threshold), "high"),
        ),
        (
            spread_ratio() >= F.lit(float(spread_threshold)),
            _alert("wide_spread", spread_ratio(), float(spread_threshold), "medium"),
        ),
        (
            F.col("event_delay_seconds") >= F.lit(float(delay_threshold)),
            _alert("delayed_event", F.col("event_delay_seconds"), float(delay_threshold), "medium"),
        ),
        (
            F.col("anomaly_hint") == F.lit("price_jump"),
            _alert("price_jump", F.col("price"), None, "high"),
        ),
    ]


def _one_rule(silver: DataFrame, rule: tuple[Column, Column]) -> DataFrame:
    condition, alert = rule
    return silver.filter(condition).select(alert.alias("a")).select("a.*")


def volume_spikes(silver: DataFrame, threshold: float = VOLUME_SPIKE_THRESHOLD) -> DataFrame:
    return _one_rule(silver, _rules(threshold, SPREAD_RATIO_THRESHOLD, DELAY_THRESHOLD_SECONDS)[0])


def wide_spreads(silver: DataFrame, threshold: float = SPREAD_RATIO_THRESHOLD) -> DataFrame:
    return _one_rule(silver, _rules(VOLUME_SPIKE_THRESHOLD, threshold, DELAY_THRESHOLD_SECONDS)[1])


def delayed_events(silver: DataFrame, threshold: float = DELAY_THRESHOLD_SECONDS) -> DataFrame:
    return _one_rule(silver, _rules(VOLUME_SPIKE_THRESHOLD, SPREAD_RATIO_THRESHOLD, threshold)[2])


def price_jumps(silver: DataFrame) -> DataFrame:
    return _one_rule(silver, _rules(VOLUME_SPIKE_THRESHOLD, SPREAD_RATIO_THRESHOLD, DELAY_THRESHOLD_SECONDS)[3])


def alerts(
    silver: DataFrame,
    volume_threshold: float = VOLUME_SPIKE_THRESHOLD,
    spread_threshold: float = SPREAD_RATIO_THRESHOLD,
    delay_threshold: float = DELAY_THRESHOLD_SECONDS,
) -> DataFrame:
    """All four rules in one pass; one row per tick and rule it meets."""
    candidates = F.array(
        *[F.when(cond, alert) for cond, alert in _rules(volume_threshold, spread_threshold, delay_threshold)]
    )
    return silver.select(F.inline(F.array_compact(candidates))).select(*ALERT_COLUMNS)


def union_anomalies(*rule_outputs: DataFrame) -> DataFrame:
    """Bag union of rule outputs, matched by column name. ``alerts`` gives the
    same rows in one scan of the clean table."""
    result = rule_outputs[0]
    for frame in rule_outputs[1:]:
        result = result.unionByName(frame)
    return result


def dedup_anomalies(found: DataFrame) -> DataFrame:
    """One row per (event_id, anomaly_type). Over clean ticks, whose ids are
    unique, this changes nothing; it is for alert sets merged from several
    sources."""
    return found.dropDuplicates(["event_id", "anomaly_type"])


def detect_anomalies(
    silver: DataFrame,
    volume_threshold: float = VOLUME_SPIKE_THRESHOLD,
    spread_threshold: float = SPREAD_RATIO_THRESHOLD,
    delay_threshold: float = DELAY_THRESHOLD_SECONDS,
    now: datetime | Column | None = None,
) -> DataFrame:
    """The anomaly table. Clean ticks have unique event ids, so (event_id,
    anomaly_type) is unique without a deduplicating shuffle."""
    found = alerts(silver, volume_threshold, spread_threshold, delay_threshold)
    return found.withColumn("gold_processed_time", clock(now)).select(*ANOMALY_COLUMNS)


def _rules_met() -> Column:
    """Names of the rules that a tick meets at the default thresholds."""
    rules = _rules(VOLUME_SPIKE_THRESHOLD, SPREAD_RATIO_THRESHOLD, DELAY_THRESHOLD_SECONDS)
    return F.array_compact(F.array(*[F.when(met, F.lit(name)) for name, (met, _) in zip(ANOMALY_TYPES, rules)]))


def hint_vs_detection(silver: DataFrame) -> DataFrame:
    """Producer labels against rule detections: one row per (label, detected
    type) pair, 'none' for ticks no rule flagged."""
    met = _rules_met()
    detected = F.when(F.size(met) == 0, F.array(F.lit("none"))).otherwise(met)
    return (
        silver.select("anomaly_hint", F.explode(detected).alias("detected_type"))
        .groupBy("anomaly_hint", "detected_type")
        .agg(F.count(F.lit(1)).alias("ticks"))
    )


def anomaly_rate_by_hour(silver: DataFrame) -> DataFrame:
    """Per symbol and UTC hour of event time: ticks, anomaly rows and the
    share of ticks with at least one anomaly."""
    found = silver.select("symbol", utc_floor("event_time", 3600).alias("hour_start"), F.size(_rules_met()).alias("rules"))
    return found.groupBy("hour_start", "symbol").agg(
        F.count(F.lit(1)).alias("ticks"),
        F.sum("rules").alias("anomaly_rows"),
        F.count_if(F.col("rules") > 0).alias("anomalous_ticks"),
        (F.count_if(F.col("rules") > 0) / F.count(F.lit(1))).alias("anomaly_rate"),
    )


def price_jumps_from_prices(
    silver: DataFrame, threshold: float = 0.05, bucket_seconds: int = ORDER_BUCKET_SECONDS
) -> DataFrame:
    """Ticks whose price moved at least ``threshold`` (relative) from the
    symbol's previous tick, for feeds that send no labels.

    The previous tick is found per (symbol, minute) and stitched across
    bucket boundaries, so a symbol with a large share of ticks is still spread over
    many tasks."""
    ticks = silver.select("event_id", "symbol", "event_time", "sequence_number", "price")
    prior = with_previous(
        ticks,
        keys=["symbol"],
        bucket=utc_floor("event_time", bucket_seconds),
        order=tick_order(),
        values=["price"],
    )
    ratio = F.abs(F.col("price") / F.col("previous_price") - 1)
    return (
        prior.withColumn("change_ratio", ratio)
        .filter(F.col("previous_price").isNotNull() & (F.col("change_ratio") >= F.lit(float(threshold))))
        .select("event_id", "symbol", "event_time", "price", "previous_price", "change_ratio")
    )
