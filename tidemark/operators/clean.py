"""Validation, deduplication and enrichment: raw rows to the clean tick table.

A tick is valid when it has an event id, a symbol and an event time, a finite
price above 0 and a volume above 0. Quotes are not checked. Among the valid
copies of one event id the earliest ``producer_time`` wins (NULL last), then
the earliest ``ingestion_time``, then the smallest ``raw_json``, so a resend
labelled ``duplicate_event`` never hides the original's label.

Deduplication is one ``groupBy(event_id)`` with ``min``: the partial
aggregate runs before the shuffle, so even an event id repeated in a third of
all rows collapses map-side instead of landing whole in one task.
"""

from __future__ import annotations

from collections.abc import Sequence
from datetime import datetime

from pyspark.sql import Column, DataFrame, Observation
from pyspark.sql import functions as F

from tidemark.functions.columns import clock, epoch_seconds, is_finite, is_json_object
from tidemark.operators.parse import parse_ticks_with_payload, type_ticks
from tidemark.schemas import RAW_COLUMNS, SILVER_COLUMNS, TYPED_COLUMNS

# What decides between copies of an event id, after the lack of a producer time.
RANKED = ["producer_time", "ingestion_time", "raw_json", "source_type", "topic", "partition", "offset"]

REJECTION_REASONS = [
    "malformed",
    "missing_event_id",
    "missing_symbol",
    "bad_event_time",
    "bad_price",
    "bad_volume",
]


def is_valid_tick() -> Column:
    """The validation rule over typed columns."""
    return (
        F.col("event_id").isNotNull()
        & F.col("symbol").isNotNull()
        & F.col("event_time").isNotNull()
        & F.col("price").isNotNull()
        & is_finite("price")
        & (F.col("price") > 0)
        & F.col("volume").isNotNull()
        & (F.col("volume") > 0)
    )


def rejection_reason() -> Column:
    """First failed check of a typed row, NULL for a valid one.

    The object test parses the text again, but only for rows that already
    failed, a small share of the feed.
    """
    return (
        F.when(is_valid_tick(), F.lit(None).cast("string"))
        .when(~is_json_object("raw_json"), "malformed")
        .when(F.col("event_id").isNull(), "missing_event_id")
        .when(F.col("symbol").isNull(), "missing_symbol")
        .when(F.col("event_time").isNull(), "bad_event_time")
        .when(
            F.col("price").isNull() | ~is_finite("price") | ~(F.col("price") > 0),
            "bad_price",
        )
        .otherwise("bad_volume")
    )


def keep_rank() -> Column:
    """Ascending rank of the copies of one event id; the smallest is kept.

    Provenance columns break the remaining ties so the choice is the same on
    every run and every partitioning.
    """
    return F.struct(F.col("producer_time").isNull().alias("producer_time_missing"), *RANKED)


def ranked_copy(columns: list[str], first: Sequence[str] = ()) -> Column:
    """A copy of a tick without its event id, ordered by ``first`` and then as by
    ``keep_rank``. Ranking the whole copy holds each column once, where a rank
    beside the copy would hold and shuffle the message text twice."""
    rest = [c for c in columns if c not in ("event_id", *RANKED, *first)]
    return F.struct(*first, F.col("producer_time").isNull().alias("producer_time_missing"), *RANKED, *rest)


def typed_with_payload(raw: DataFrame) -> DataFrame:
    """Typed ticks that still carry ``raw_json``."""
    return type_ticks(parse_ticks_with_payload(raw))


def valid_ticks(typed: DataFrame) -> DataFrame:
    return typed.filter(is_valid_tick())


def dedup_ticks(valid: DataFrame) -> DataFrame:
    """One row per event id: the copy with the smallest ``keep_rank``."""
    kept = valid.groupBy("event_id").agg(F.min(ranked_copy(valid.columns)).alias("kept"))
    return kept.select(*[c if c == "event_id" else f"kept.{c}" for c in valid.columns])


def with_spread(ticks: DataFrame) -> DataFrame:
    """ask - bid: NULL if a side is missing, negative for a crossed quote."""
    return ticks.withColumn("spread", F.col("ask") - F.col("bid"))


def with_mid_price(ticks: DataFrame) -> DataFrame:
    return ticks.withColumn("mid_price", (F.col("ask") + F.col("bid")) / F.lit(2.0))


def with_notional(ticks: DataFrame) -> DataFrame:
    return ticks.withColumn("notional_value", F.col("price") * F.col("volume"))


def with_event_delay(ticks: DataFrame) -> DataFrame:
    """Whole epoch seconds of ingestion minus those of the event: 00.9 to 01.1
    counts as one second, and the wait for the next ingest run is included.
    Can be negative."""
    return ticks.withColumn(
        "event_delay_seconds", epoch_seconds("ingestion_time") - epoch_seconds("event_time")
    )


def with_stamp(df: DataFrame, name: str, now: datetime | Column | None = None) -> DataFrame:
    """Adds a processing-time column: ``now``, or the query's own clock."""
    return df.withColumn(name, clock(now))


def enrich(ticks: DataFrame, now: datetime | Column | None = None) -> DataFrame:
    """Adds spread, mid price, notional, delay and the processing stamp."""
    enriched = with_event_delay(with_notional(with_mid_price(with_spread(ticks))))
    return with_stamp(enriched, "silver_processed_time", now)


def completeness_measures() -> list[Column]:
    """Counts of all typed rows and of the five required fields."""
    return [
        F.count(F.lit(1)).alias("parsed_rows_before_filter"),
        F.count("event_id").alias("non_null_event_id"),
        F.count("symbol").alias("non_null_symbol"),
        F.count("event_time").alias("non_null_event_time"),
        F.count("price").alias("non_null_price"),
        F.count("volume").alias("non_null_volume"),
    ]


def clean_ticks(
    raw: DataFrame,
    now: datetime | Column | None = None,
    observation: Observation | None = None,
) -> DataFrame:
    """The clean tick table: parse, type, validate, deduplicate, enrich.

    With an ``observation``, the completeness counts of the typed rows are
    collected while the table is computed, without another pass over the
    raw table."""
    typed = typed_with_payload(raw)
    if observation is not None:
        typed = typed.observe(observation, *completeness_measures())
    deduped = dedup_ticks(valid_ticks(typed))
    return enrich(deduped, now).select(*SILVER_COLUMNS)


def rejected_ticks(raw: DataFrame) -> DataFrame:
    """Every raw row that cleaning rejects, with the first reason it fails."""
    typed = typed_with_payload(raw)
    return (
        typed.withColumn("reason", rejection_reason())
        .filter(F.col("reason").isNotNull())
        .select("raw_json", "ingestion_time", "source_type", "topic", "partition", "offset", "reason")
    )


def duplicate_ticks(raw: DataFrame) -> DataFrame:
    """Event ids with two or more valid copies, and the copy cleaning keeps.

    Two aggregation levels: by (event_id, raw_json), then by event_id. Both
    combine map-side, so a heavily repeated id is spread by payload before it
    is reduced, and distinct payloads are counted without an ``Expand``.
    """
    valid = valid_ticks(typed_with_payload(raw))
    kept = F.struct("producer_time", "anomaly_hint", "symbol")
    per_payload = valid.groupBy("event_id", "raw_json").agg(
        F.count(F.lit(1)).alias("copies"),
        F.min_by(kept, keep_rank()).alias("kept"),
        F.min(keep_rank()).alias("rank"),
        F.min("ingestion_time").alias("first_ingestion_time"),
        F.max("ingestion_time").alias("last_ingestion_time"),
    )
    per_id = per_payload.groupBy("event_id").agg(
        F.sum("copies").alias("copies"),
        F.count(F.lit(1)).alias("distinct_payloads"),
        F.min_by("kept", "rank").alias("kept"),
        F.min("first_ingestion_time").alias("first_ingestion_time"),
        F.max("last_ingestion_time").alias("last_ingestion_time"),
    )
    return per_id.filter(F.col("copies") >= 2).select(
        "event_id",
        F.col("kept.symbol").alias("symbol"),
        "copies",
        "distinct_payloads",
        F.col("kept.producer_time").alias("kept_producer_time"),
        F.col("kept.anomaly_hint").alias("kept_anomaly_hint"),
        "first_ingestion_time",
        "last_ingestion_time",
    )


__all__ = [
    "RAW_COLUMNS",
    "REJECTION_REASONS",
    "clean_ticks",
    "dedup_ticks",
    "duplicate_ticks",
    "enrich",
    "with_event_delay",
    "with_mid_price",
    "with_notional",
    "with_spread",
    "with_stamp",
    "is_valid_tick",
    "keep_rank",
    "rejected_ticks",
    "rejection_reason",
    "typed_with_payload",
    "valid_ticks",
]
