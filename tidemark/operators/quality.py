"""Data-quality profiles, audits and reconciliations.

Global profiles are single-row aggregates: every task reduces its rows to one
partial row, so they scale with the scan, not with a shuffle. Per-key audits
are two-level aggregates where a count of distinct values is needed, which
avoids the ``Expand`` Spark plans for a distinct aggregate next to others.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tidemark.functions.columns import is_blank, is_finite, is_json_object, micros_z_instant, utc_date, utc_floor
from tidemark.operators.clean import completeness_measures, dedup_ticks, is_valid_tick, typed_with_payload
from tidemark.operators.parse import parse_once, type_ticks
from tidemark.schemas import TEXT_TICK_SCHEMA, TICK_FIELDS


def completeness_profile(typed: DataFrame) -> DataFrame:
    """Before filtering: all rows and the non-NULL count of the five required
    fields (a NaN price counts as present)."""
    return typed.agg(*completeness_measures())


def parse_audit(strict: DataFrame) -> DataFrame:
    """How many raw messages yield each field under the strict parse."""
    return strict.agg(
        F.count(F.lit(1)).alias("bronze_rows_checked"),
        F.count("event_id").alias("parsed_event_ids"),
        F.count("symbol").alias("parsed_symbols"),
        F.count("event_time").alias("parsed_event_time_strings"),
        F.count(micros_z_instant("event_time")).alias("parsed_event_timestamps"),
        F.count("price").alias("parsed_prices"),
        F.count("volume").alias("parsed_volumes"),
    )


def bronze_summary(raw: DataFrame) -> DataFrame:
    return raw.agg(
        F.count(F.lit(1)).alias("bronze_rows"),
        F.max("ingestion_time").alias("latest_ingestion_time"),
    )


def silver_summary(silver: DataFrame) -> DataFrame:
    """Row count, exact distinct ids, event time range and the largest delay."""
    return silver.agg(
        F.count(F.lit(1)).alias("silver_rows"),
        F.count_distinct("event_id").alias("distinct_event_ids"),
        F.min("event_time").alias("earliest_event_time"),
        F.max("event_time").alias("latest_event_time"),
        F.max("event_delay_seconds").alias("max_event_delay_seconds"),
    )


def contract_violations(typed: DataFrame) -> DataFrame:
    """Rows breaking the tick contract: a missing required field (all but the
    hint), a non-finite or non-positive price, a non-positive volume, or a bid
    not below the ask."""
    required = [c for c in TICK_FIELDS if c != "anomaly_hint"]
    missing = F.lit(False)
    for c in required:
        missing = missing | F.col(c).isNull()
    bad_price = F.col("price").isNotNull() & (~is_finite("price") | ~(F.col("price") > 0))
    bad_volume = F.col("volume").isNotNull() & ~(F.col("volume") > 0)
    crossed = F.col("bid").isNotNull() & F.col("ask").isNotNull() & (F.col("bid") >= F.col("ask"))
    return typed.agg(
        F.count(F.lit(1)).alias("rows_checked"),
        F.count_if(missing).alias("missing_field_rows"),
        F.count_if(bad_price).alias("bad_price_rows"),
        F.count_if(bad_volume).alias("bad_volume_rows"),
        F.count_if(crossed).alias("crossed_quote_rows"),
        F.count_if(missing | bad_price | bad_volume | crossed).alias("violating_rows"),
    )


def reconcile_bronze_silver(raw: DataFrame) -> DataFrame:
    """Accounts for every raw row per source: rejected, dropped as a
    duplicate, or kept in the clean table (the source of the kept copy)."""
    typed = typed_with_payload(raw).withColumn("_valid", is_valid_tick())
    totals = typed.groupBy("source_type").agg(
        F.count(F.lit(1)).alias("raw_rows"),
        F.count_if(~F.col("_valid")).alias("rejected_rows"),
    )
    kept = (
        dedup_ticks(typed.filter(F.col("_valid")).drop("_valid"))
        .groupBy("source_type")
        .agg(F.count(F.lit(1)).alias("kept_rows"))
    )
    joined = totals.join(kept, "source_type", "left").withColumn(
        "kept_rows", F.coalesce(F.col("kept_rows"), F.lit(0).cast("bigint"))
    )
    return joined.select(
        "source_type",
        "raw_rows",
        "rejected_rows",
        (F.col("raw_rows") - F.col("rejected_rows")).alias("valid_rows"),
        (F.col("raw_rows") - F.col("rejected_rows") - F.col("kept_rows")).alias("duplicates_dropped"),
        "kept_rows",
    )


def file_ingest_stats(lines: DataFrame) -> DataFrame:
    """Per landed file: blank, malformed, valid and rejected lines and the
    event time range of its valid ticks. Files are bounded in size, so the
    per-file aggregate is small; lines are parsed once."""
    fields = parse_once(lines, "line", TEXT_TICK_SCHEMA, ["file_path", "file_modified", "line"])
    typed = type_ticks(fields).withColumns(
        {"_blank": is_blank("line"), "_valid": is_valid_tick()}
    )
    malformed = ~F.col("_blank") & ~F.col("_valid") & ~is_json_object("line")
    return typed.groupBy("file_path").agg(
        F.max("file_modified").alias("file_modified"),
        F.count(F.lit(1)).alias("lines"),
        F.count_if(F.col("_blank")).alias("blank_lines"),
        F.count_if(malformed).alias("malformed_lines"),
        F.count_if(F.col("_valid")).alias("valid_ticks"),
        F.count_if(~F.col("_blank") & ~F.col("_valid")).alias("rejected_lines"),
        F.min(F.when(F.col("_valid"), F.col("event_time"))).alias("first_event_time"),
        F.max(F.when(F.col("_valid"), F.col("event_time"))).alias("last_event_time"),
    )


def kafka_partition_health(raw: DataFrame) -> DataFrame:
    """Per broker topic and partition: records, offset range, missing and
    repeated offsets, NULL keys and payloads, and the worst ingest lag.

    Offsets are first reduced per (topic, partition, offset), which spreads a
    busy partition across tasks; the second level then counts distinct
    offsets as rows."""
    lag = (F.unix_micros("ingestion_time") - F.unix_micros("source_timestamp")) / F.lit(1e6)
    per_offset = (
        raw.filter(F.col("source_type") == "kafka")
        .groupBy("topic", "partition", "offset")
        .agg(
            F.count(F.lit(1)).alias("rows"),
            F.count_if(F.col("message_key").isNull()).alias("null_keys"),
            F.count_if(F.col("raw_json").isNull()).alias("null_payloads"),
            F.max(lag).alias("lag"),
        )
    )
    per_partition = per_offset.groupBy("topic", "partition").agg(
        F.sum("rows").alias("records"),
        F.min("offset").alias("min_offset"),
        F.max("offset").alias("max_offset"),
        F.count("offset").alias("_distinct"),
        F.sum("null_keys").alias("null_keys"),
        F.sum("null_payloads").alias("null_payloads"),
        F.max("lag").alias("max_lag_seconds"),
    )
    return per_partition.select(
        "topic",
        "partition",
        "records",
        "min_offset",
        "max_offset",
        (F.col("max_offset") - F.col("min_offset") + 1 - F.col("_distinct")).alias("missing_offsets"),
        (F.col("records") - F.col("_distinct")).alias("repeated_rows"),
        "null_keys",
        "null_payloads",
        "max_lag_seconds",
    )


def ingest_latency_profile(silver: DataFrame, threshold: float = 60.0) -> DataFrame:
    """Delay per source and UTC hour of ingestion, with nearest-rank median
    and 99th percentile (``percentile_disc`` counts values, so a group's
    memory is bounded by its distinct delays, not its rows)."""
    delay = F.col("event_delay_seconds")
    return silver.groupBy("source_type", utc_floor("ingestion_time", 3600).alias("ingest_hour")).agg(
        F.count(F.lit(1)).alias("ticks"),
        F.avg(delay).alias("avg_delay_seconds"),
        F.expr("percentile_disc(0.5) WITHIN GROUP (ORDER BY event_delay_seconds)").cast("bigint").alias(
            "p50_delay_seconds"
        ),
        F.expr("percentile_disc(0.99) WITHIN GROUP (ORDER BY event_delay_seconds)").cast("bigint").alias(
            "p99_delay_seconds"
        ),
        F.max(delay).alias("max_delay_seconds"),
        F.count_if(delay >= F.lit(float(threshold))).alias("late_ticks"),
    )


def crossed_quotes(silver: DataFrame) -> DataFrame:
    """Ticks whose quotes are crossed (bid above ask) or locked (equal)."""
    return silver.filter(
        F.col("bid").isNotNull() & F.col("ask").isNotNull() & (F.col("spread") <= 0)
    ).select(
        "event_id",
        "symbol",
        "event_time",
        "bid",
        "ask",
        "spread",
        F.when(F.col("spread") < 0, "crossed").otherwise("locked").alias("quote_state"),
    )


def approx_distinct_ids(raw: DataFrame, rsd: float = 0.01) -> DataFrame:
    """Valid raw rows and an HyperLogLog estimate of distinct event ids per
    symbol and UTC day, before deduplication. The sketch merges map-side, so
    it never shuffles the ids themselves."""
    valid = typed_with_payload(raw).filter(is_valid_tick())
    return valid.groupBy(utc_date("event_time").alias("trade_date"), "symbol").agg(
        F.count(F.lit(1)).alias("valid_rows"),
        F.approx_count_distinct("event_id", rsd).alias("approx_distinct_ids"),
    )


def approx_delay_quantiles(silver: DataFrame, accuracy: int = 10000) -> DataFrame:
    """Approximate 50th, 95th and 99th percentile delay per symbol and source."""
    q = F.percentile_approx("event_delay_seconds", [0.5, 0.95, 0.99], accuracy)
    return silver.groupBy("symbol", "source_type").agg(F.count(F.lit(1)).alias("ticks"), q.alias("q")).select(
        "symbol",
        "source_type",
        "ticks",
        F.col("q")[0].alias("p50_delay"),
        F.col("q")[1].alias("p95_delay"),
        F.col("q")[2].alias("p99_delay"),
    )


def approx_price_quantiles(silver: DataFrame, accuracy: int = 10000) -> DataFrame:
    """Approximate 5th, 50th and 95th percentile price per symbol and UTC day."""
    q = F.percentile_approx("price", [0.05, 0.5, 0.95], accuracy)
    return (
        silver.groupBy(utc_date("event_time").alias("trade_date"), "symbol")
        .agg(F.count(F.lit(1)).alias("ticks"), q.alias("q"))
        .select(
            "trade_date",
            "symbol",
            "ticks",
            F.col("q")[0].alias("p05_price"),
            F.col("q")[1].alias("p50_price"),
            F.col("q")[2].alias("p95_price"),
        )
    )
