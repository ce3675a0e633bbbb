"""Reviews of the feed itself: quote quality by venue, fields that come and go,
and alert thresholds measured against the producer's labels."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tidemark.functions.columns import utc_date
from tidemark.operators.anomalies import spread_ratio
from tidemark.schemas import (
    DELAY_THRESHOLD_SECONDS,
    SPREAD_RATIO_THRESHOLD,
    TICK_FIELDS,
    VOLUME_SPIKE_THRESHOLD,
)


def venue_quote_quality(silver: DataFrame, threshold: float = SPREAD_RATIO_THRESHOLD) -> DataFrame:
    """Per UTC day and venue: the shares of ticks whose quote is missing, crossed,
    locked or at least ``threshold`` of the price wide. A tick is in one class at
    most; venues are compared as sent, and ticks without one form a group."""
    spread = F.col("spread")
    classes = {
        "missing": F.col("bid").isNull() | F.col("ask").isNull(),
        "crossed": spread < 0,
        "locked": spread == 0,
        "wide": (spread > 0) & (spread_ratio() >= F.lit(float(threshold))),
    }
    counted = silver.groupBy(utc_date("event_time").alias("trade_date"), "exchange").agg(
        F.count(F.lit(1)).alias("ticks"), *[F.count_if(test).alias(name) for name, test in classes.items()]
    )
    bad = sum((F.col(name) for name in classes), F.lit(0))
    return counted.select(
        "trade_date",
        "exchange",
        "ticks",
        *[(F.col(name) / F.col("ticks")).alias(f"{name}_share") for name in classes],
        (bad / F.col("ticks")).alias("bad_share"),
    )


def _typed_fields(text: str) -> Column:
    """The top-level fields of a JSON object as a map; NULL for other text.

    As in ``json_object``, a mark after the text shows where it ends."""
    marked = F.concat(F.lit("["), F.col(text), F.lit(',{"_end":"."}]'))
    options = {"allowSingleQuotes": "false", "allowNonNumericNumbers": "false"}
    read = F.from_json(marked, "array<map<string,variant>>", options)
    alone = F.transform(
        F.array(read),
        lambda a: F.when((F.size(a) == 2) & F.map_contains_key(F.get(a, F.lit(1)), "_end"), F.get(a, F.lit(0))),
    )
    return F.get(alone, F.lit(0))


def _json_type(value: Column) -> Column:
    kind = F.regexp_extract(F.schema_of_variant(value), "^[A-Z]+", 0)
    return (
        F.when(value.isNull() | (kind == "VOID"), "null")
        .when(kind.isin("STRING", "BOOLEAN", "OBJECT", "ARRAY"), F.lower(kind))
        .otherwise("number")
    )


def feed_schema_drift(raw: DataFrame) -> DataFrame:
    """Per ingestion day: each top-level field and JSON type that messages carry,
    how many carry it, and since when. Parsing drops unknown fields silently;
    this shows new, vanished and retyped ones. Only JSON objects count, and of a
    field repeated within a message only the last value."""
    fields = raw.select(
        F.inline(F.array(F.struct(utc_date("ingestion_time").alias("ingestion_date"), _typed_fields("raw_json").alias("fields"))))
    ).filter(F.col("fields").isNotNull())
    rest = F.map_keys("fields")
    last = F.filter(
        F.map_entries("fields"), lambda e, i: ~F.array_contains(F.slice(rest, i + 2, F.size("fields") + 1), e["key"])
    )
    found = F.transform(last, lambda e: F.struct(e["key"].alias("field"), _json_type(e["value"]).alias("json_type")))
    message = F.struct(F.lit(None).cast("string").alias("field"), F.lit(None).cast("string").alias("json_type"))
    counted = (
        fields.select("ingestion_date", F.inline(F.concat(F.array(message), found)))
        .groupBy("ingestion_date", "field", "json_type")
        .agg(F.count(F.lit(1)).alias("messages"))
    )
    all_messages = F.max(F.when(F.col("field").isNull(), F.col("messages"))).over(Window.partitionBy("ingestion_date"))
    first_seen = F.min("ingestion_date").over(Window.partitionBy("field", "json_type"))
    return (
        counted.withColumn("share", F.col("messages") / all_messages)
        .filter(F.col("field").isNotNull())
        .select(
            "ingestion_date",
            "field",
            "json_type",
            "messages",
            "share",
            F.col("field").isin(TICK_FIELDS).alias("known"),
            first_seen.alias("first_seen"),
        )
    )


def _value_range(value: Column) -> Column:
    """A whole number that never falls as the value grows: 1000 steps for each
    factor of e, on either side of zero."""
    return F.signum(value) * F.when(value == 0, 0).otherwise(F.floor(F.ln(F.abs(value)) * 1000) + 1_000_000)


def tune_thresholds(silver: DataFrame) -> DataFrame:
    """Per alert rule: the threshold whose alerts agree best with the producer's
    labels (highest F1, then highest value), beside the score of the default.

    Every value in the data is a candidate. Ticks are counted by value first;
    counts above a value are then summed within narrow ranges of values, plus
    the total of all higher ranges, so no rule's values meet in one task."""
    rules = {
        "volume_spike": (F.col("volume"), VOLUME_SPIKE_THRESHOLD),
        "wide_spread": (spread_ratio(), SPREAD_RATIO_THRESHOLD),
        "delayed_event": (F.col("event_delay_seconds"), DELAY_THRESHOLD_SECONDS),
    }

    def observed(name: str, value: Column) -> Column:
        labelled = F.coalesce(F.col("anomaly_hint") == name, F.lit(False)).cast("long")
        return F.struct(F.lit(name).alias("rule"), value.cast("double").alias("value"), labelled.alias("labelled"))

    counted = (
        silver.select(F.inline(F.array(*[observed(name, value) for name, (value, _) in rules.items()])))
        .groupBy("rule", "value")
        .agg(F.count(F.lit(1)).alias("ticks"), F.sum("labelled").alias("labelled"))
        .withColumn("range", _value_range(F.col("value")))
    )
    higher = Window.partitionBy("rule").orderBy(F.desc("range")).rowsBetween(Window.unboundedPreceding, -1)
    ranges = (
        counted.filter("value is not null")
        .groupBy("rule", "range")
        .agg(F.sum("ticks").alias("ticks"), F.sum("labelled").alias("labelled"))
        .select("rule", "range", F.sum("ticks").over(higher).alias("more_ticks"), F.sum("labelled").over(higher).alias("more_labelled"))
    )
    inside = Window.partitionBy("rule", "range").orderBy(F.desc("value")).rowsBetween(Window.unboundedPreceding, 0)

    def at_least(name: str) -> Column:
        return F.sum(name).over(inside) + F.coalesce(F.col(f"more_{name}"), F.lit(0))

    totals = counted.groupBy("rule").agg(F.sum("labelled").alias("all_labelled"))
    default = F.element_at(F.create_map(*[F.lit(x) for name, (_, at) in rules.items() for x in (name, float(at))]), F.col("rule"))
    candidates = (
        counted.filter("value is not null")
        .join(ranges, ["rule", "range"])
        .select("rule", "value", at_least("ticks").alias("alerts"), at_least("labelled").alias("hits"))
        .join(totals, "rule")
        .withColumn("f1", 2 * F.col("hits") / (F.col("alerts") + F.col("all_labelled")))
    )
    best = candidates.groupBy("rule").agg(
        F.max_by(F.struct("value", "alerts", "hits", "f1"), F.when(F.col("hits") > 0, F.struct("f1", "value"))).alias("best"),
        F.min_by("f1", F.when(F.col("value") >= default, F.col("value"))).alias("f1_at_default"),
    )
    every_rule = silver.sparkSession.range(1).select(F.explode(F.array(*map(F.lit, rules))).alias("rule"))
    return (
        every_rule.join(totals, "rule", "left")
        .join(best, "rule", "left")
        .select(
            "rule",
            F.coalesce("all_labelled", F.lit(0)).alias("labelled"),
            F.col("best.value").alias("suggested_threshold"),
            F.col("best.alerts").alias("alerts"),
            F.col("best.hits").alias("hits"),
            F.col("best.f1").alias("f1"),
            default.alias("current_threshold"),
            F.coalesce("f1_at_default", F.when(F.col("all_labelled") > 0, 0.0)).alias("current_f1"),
        )
    )
