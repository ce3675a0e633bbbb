"""Ready-to-run jobs over a folder of source tables.

Each function takes a session and a folder holding the project's Parquet
tables (``bronze_ticks``, ``tick_lines``, ``tick_records``, ``trade_prints``,
``instruments``) and returns the job's result as a DataFrame. Jobs that write
tables do so under a fresh folder inside the cluster's shared
``spark.checkpoint.dir``.

The processing clock of a job that reads the raw table is the newest
``ingestion_time`` in it: a refresh is stamped, and freshness judged, as of
the latest landed data, so rerunning a job over the same tables gives the same
rows. Every operator also takes an explicit ``now`` for scheduled use.
"""

from __future__ import annotations

from datetime import datetime, timedelta, timezone

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tidemark.operators import activity, anomalies, clean, feed_review, health, kpis, market, parse, prepare, quality, reports
from tidemark.plans import dated_tables, updates
from tidemark.plans.refresh import refresh_gold as run_refresh
from tidemark.plans.refresh import refresh_tables
from tidemark.schemas import ANOMALY_TABLE, CLEAN_TABLE, HEALTH_TABLE, KPI_COLUMNS, KPI_TABLE, SILVER_COLUMNS, TICK_FIELDS
from tidemark.sources import files, kafka
from tidemark.sources.tables import current_namespace_kept, ensure_namespace, join, new_workspace, qualified, stored

EPOCH = datetime(1970, 1, 1, tzinfo=timezone.utc)


def table(spark: SparkSession, source_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(join(source_dir, f"{name}.parquet"))


def raw_ticks(spark: SparkSession, source_dir: str) -> DataFrame:
    return table(spark, source_dir, "bronze_ticks")


def latest_instant(*columns: tuple[DataFrame, str]) -> datetime:
    """The greatest value of the given timestamp columns, exact to the
    microsecond (a single-row aggregate per column)."""
    best = None
    for df, name in columns:
        micros = df.agg(F.max(F.unix_micros(F.col(name)))).first()[0]
        if micros is not None and (best is None or micros > best):
            best = micros
    if best is None:
        return datetime.now(timezone.utc)
    return EPOCH + timedelta(microseconds=best)


def data_clock(spark: SparkSession, source_dir: str) -> datetime:
    """Newest ingestion time in the raw table."""
    return latest_instant((raw_ticks(spark, source_dir), "ingestion_time"))


def _silver(spark: SparkSession, source_dir: str, now: datetime | Column | None = None) -> DataFrame:
    now = now if now is not None else data_clock(spark, source_dir)
    return clean.clean_ticks(raw_ticks(spark, source_dir), now)


def _anomalies(spark: SparkSession, source_dir: str) -> DataFrame:
    now = data_clock(spark, source_dir)
    return anomalies.detect_anomalies(_silver(spark, source_dir, now), now=now)


def _refreshed(spark: SparkSession, source_dir: str, *stages: str) -> str:
    """Rebuilds the clean table and the given dashboard tables into a fresh
    namespace and returns its name."""
    location = new_workspace(spark, "refresh")
    namespace = "tidemark_" + location.rsplit("-", 1)[-1]
    with current_namespace_kept(spark):
        refresh_tables(spark, raw_ticks(spark, source_dir), namespace, location, stages, now=data_clock(spark, source_dir))
    return namespace


# Parsing and typing -------------------------------------------------------


def parse_ticks(spark: SparkSession, source_dir: str) -> DataFrame:
    return parse.parse_ticks(raw_ticks(spark, source_dir))


def parse_ticks_strict(spark: SparkSession, source_dir: str) -> DataFrame:
    return parse.parse_ticks_strict(raw_ticks(spark, source_dir))


def typed_ticks(spark: SparkSession, source_dir: str) -> DataFrame:
    return parse.typed_ticks(raw_ticks(spark, source_dir))


def file_envelope(spark: SparkSession, source_dir: str) -> DataFrame:
    lines = table(spark, source_dir, "tick_lines")
    return files.file_envelope(lines, data_clock(spark, source_dir))


def kafka_envelope(spark: SparkSession, source_dir: str) -> DataFrame:
    records = table(spark, source_dir, "tick_records")
    return kafka.kafka_envelope(records, data_clock(spark, source_dir))


# Cleaning -----------------------------------------------------------------


def clean_ticks(spark: SparkSession, source_dir: str) -> DataFrame:
    """Replaces the clean table in a fresh namespace and returns it as written."""
    namespace = _refreshed(spark, source_dir, "clean")
    return spark.table(qualified(namespace, CLEAN_TABLE))


def rejected_ticks(spark: SparkSession, source_dir: str) -> DataFrame:
    """Writes the quarantine table (every rejected raw row with its reason)
    under a fresh folder and returns it as written."""
    path = join(new_workspace(spark, "quarantine"), "rejected_ticks")
    clean.rejected_ticks(raw_ticks(spark, source_dir)).write.mode("errorifexists").parquet(path)
    return spark.read.parquet(path)


def duplicate_ticks(spark: SparkSession, source_dir: str) -> DataFrame:
    return clean.duplicate_ticks(raw_ticks(spark, source_dir))


# Dashboard tables -----------------------------------------------------------


def symbol_kpis(spark: SparkSession, source_dir: str) -> DataFrame:
    return spark.table(qualified(_refreshed(spark, source_dir, "kpis"), KPI_TABLE))


def detect_anomalies(spark: SparkSession, source_dir: str) -> DataFrame:
    return spark.table(qualified(_refreshed(spark, source_dir, "anomalies"), ANOMALY_TABLE))


def market_health(spark: SparkSession, source_dir: str) -> DataFrame:
    return spark.table(qualified(_refreshed(spark, source_dir, "health"), HEALTH_TABLE))


def refresh_gold(spark: SparkSession, source_dir: str) -> DataFrame:
    location = new_workspace(spark, "refresh")
    namespace = "tidemark_" + location.rsplit("-", 1)[-1]
    with current_namespace_kept(spark):
        return run_refresh(spark, raw_ticks(spark, source_dir), namespace, location, now=data_clock(spark, source_dir))


def volume_spikes(spark: SparkSession, source_dir: str) -> DataFrame:
    return anomalies.volume_spikes(_silver(spark, source_dir))


def wide_spreads(spark: SparkSession, source_dir: str) -> DataFrame:
    return anomalies.wide_spreads(_silver(spark, source_dir))


def delayed_events(spark: SparkSession, source_dir: str) -> DataFrame:
    return anomalies.delayed_events(_silver(spark, source_dir))


def price_jumps(spark: SparkSession, source_dir: str) -> DataFrame:
    return anomalies.price_jumps(_silver(spark, source_dir))


def latest_by_symbol(spark: SparkSession, source_dir: str) -> DataFrame:
    return health.latest_by_symbol(_silver(spark, source_dir))


def anomalies_by_symbol(spark: SparkSession, source_dir: str) -> DataFrame:
    return health.anomalies_by_symbol(_anomalies(spark, source_dir))


# Profiles and validation ----------------------------------------------------


def completeness_profile(spark: SparkSession, source_dir: str) -> DataFrame:
    return quality.completeness_profile(parse.typed_ticks(raw_ticks(spark, source_dir)))


def parse_audit(spark: SparkSession, source_dir: str) -> DataFrame:
    return quality.parse_audit(parse.parse_ticks_strict(raw_ticks(spark, source_dir)))


def bronze_summary(spark: SparkSession, source_dir: str) -> DataFrame:
    return quality.bronze_summary(raw_ticks(spark, source_dir))


def silver_summary(spark: SparkSession, source_dir: str) -> DataFrame:
    return quality.silver_summary(_silver(spark, source_dir))


def symbol_activity(spark: SparkSession, source_dir: str) -> DataFrame:
    return reports.symbol_activity(_silver(spark, source_dir))


def contract_violations(spark: SparkSession, source_dir: str) -> DataFrame:
    return quality.contract_violations(parse.typed_ticks(raw_ticks(spark, source_dir)))


def reconcile_bronze_silver(spark: SparkSession, source_dir: str) -> DataFrame:
    return quality.reconcile_bronze_silver(raw_ticks(spark, source_dir))


def file_ingest_stats(spark: SparkSession, source_dir: str) -> DataFrame:
    return quality.file_ingest_stats(table(spark, source_dir, "tick_lines"))


def kafka_partition_health(spark: SparkSession, source_dir: str) -> DataFrame:
    return quality.kafka_partition_health(raw_ticks(spark, source_dir))


def ingest_latency_profile(spark: SparkSession, source_dir: str) -> DataFrame:
    return quality.ingest_latency_profile(_silver(spark, source_dir))


def approx_distinct_ids(spark: SparkSession, source_dir: str) -> DataFrame:
    return quality.approx_distinct_ids(raw_ticks(spark, source_dir))


def approx_delay_quantiles(spark: SparkSession, source_dir: str) -> DataFrame:
    return quality.approx_delay_quantiles(_silver(spark, source_dir))


def approx_price_quantiles(spark: SparkSession, source_dir: str) -> DataFrame:
    return quality.approx_price_quantiles(_silver(spark, source_dir))


# Dashboard datasets -----------------------------------------------------------


def anomaly_counts(spark: SparkSession, source_dir: str) -> DataFrame:
    return reports.anomaly_counts(_anomalies(spark, source_dir))


def health_board(spark: SparkSession, source_dir: str) -> DataFrame:
    now = data_clock(spark, source_dir)
    silver = _silver(spark, source_dir, now)
    found = anomalies.detect_anomalies(silver, now=now)
    return reports.health_board(health.market_health(silver, found, now))


def kpi_trend(spark: SparkSession, source_dir: str) -> DataFrame:
    now = data_clock(spark, source_dir)
    return reports.kpi_trend(kpis.symbol_kpis(_silver(spark, source_dir, now), now=now))


def anomaly_feed(spark: SparkSession, source_dir: str) -> DataFrame:
    return reports.anomaly_feed(_anomalies(spark, source_dir))


def recent_anomalies(spark: SparkSession, source_dir: str) -> DataFrame:
    return reports.recent_anomalies(_anomalies(spark, source_dir))


def preview_typed(spark: SparkSession, source_dir: str) -> DataFrame:
    return reports.preview_typed(parse.typed_ticks(raw_ticks(spark, source_dir)))


def preview_parsed(spark: SparkSession, source_dir: str) -> DataFrame:
    return reports.preview_parsed(parse.parse_ticks_strict(raw_ticks(spark, source_dir)))


# Market analytics -------------------------------------------------------------


def ohlcv_bars(spark: SparkSession, source_dir: str) -> DataFrame:
    return kpis.ohlcv_bars(_silver(spark, source_dir))


def sliding_vwap(spark: SparkSession, source_dir: str) -> DataFrame:
    return kpis.sliding_vwap(_silver(spark, source_dir))


def daily_symbol_summary(spark: SparkSession, source_dir: str) -> DataFrame:
    return kpis.daily_symbol_summary(_silver(spark, source_dir))


def hourly_rollup(spark: SparkSession, source_dir: str) -> DataFrame:
    now = data_clock(spark, source_dir)
    return kpis.hourly_rollup(kpis.symbol_kpis(_silver(spark, source_dir, now), now=now))


def return_volatility(spark: SparkSession, source_dir: str) -> DataFrame:
    return kpis.return_volatility(kpis.ohlcv_bars(_silver(spark, source_dir)))


def sequence_gaps(spark: SparkSession, source_dir: str) -> DataFrame:
    return activity.sequence_gaps(_silver(spark, source_dir))


def feed_gaps(spark: SparkSession, source_dir: str) -> DataFrame:
    return activity.feed_gaps(_silver(spark, source_dir))


def burst_sessions(spark: SparkSession, source_dir: str) -> DataFrame:
    return activity.burst_sessions(_silver(spark, source_dir))


def crossed_quotes(spark: SparkSession, source_dir: str) -> DataFrame:
    return quality.crossed_quotes(_silver(spark, source_dir))


def exchange_breakdown(spark: SparkSession, source_dir: str) -> DataFrame:
    return activity.exchange_breakdown(_silver(spark, source_dir))


def top_symbols_by_notional(spark: SparkSession, source_dir: str) -> DataFrame:
    return activity.top_symbols_by_notional(_silver(spark, source_dir))


def hint_vs_detection(spark: SparkSession, source_dir: str) -> DataFrame:
    return anomalies.hint_vs_detection(_silver(spark, source_dir))


def anomaly_rate_by_hour(spark: SparkSession, source_dir: str) -> DataFrame:
    return anomalies.anomaly_rate_by_hour(_silver(spark, source_dir))


def price_jumps_from_prices(spark: SparkSession, source_dir: str) -> DataFrame:
    return anomalies.price_jumps_from_prices(_silver(spark, source_dir))


def universe_freshness(spark: SparkSession, source_dir: str) -> DataFrame:
    now = data_clock(spark, source_dir)
    return health.universe_freshness(table(spark, source_dir, "instruments"), _silver(spark, source_dir, now), now)


def unknown_symbols(spark: SparkSession, source_dir: str) -> DataFrame:
    return health.unknown_symbols(_silver(spark, source_dir), table(spark, source_dir, "instruments"))


def trade_execution_quality(spark: SparkSession, source_dir: str) -> DataFrame:
    return market.trade_execution_quality(table(spark, source_dir, "trade_prints"), _silver(spark, source_dir))


def vwap_deviation_alerts(spark: SparkSession, source_dir: str) -> DataFrame:
    return market.vwap_deviation_alerts(_silver(spark, source_dir))


def market_index(spark: SparkSession, source_dir: str) -> DataFrame:
    return market.market_index(_silver(spark, source_dir), table(spark, source_dir, "instruments"))


# Feed reviews -----------------------------------------------------------------


def venue_quote_quality(spark: SparkSession, source_dir: str) -> DataFrame:
    return feed_review.venue_quote_quality(_silver(spark, source_dir))


def feed_schema_drift(spark: SparkSession, source_dir: str) -> DataFrame:
    return feed_review.feed_schema_drift(raw_ticks(spark, source_dir))


def tune_thresholds(spark: SparkSession, source_dir: str) -> DataFrame:
    return feed_review.tune_thresholds(_silver(spark, source_dir))


def late_tick_impact(spark: SparkSession, source_dir: str) -> DataFrame:
    from tidemark.plans.incremental import late_tick_impact as changed_by_late_ticks

    return changed_by_late_ticks(raw_ticks(spark, source_dir))


# Feeds out ------------------------------------------------------------------


def export_ticks_jsonl(spark: SparkSession, source_dir: str) -> DataFrame:
    """Writes the clean ticks as JSON-line files (25 per file) under a fresh
    folder and returns the files read back, one row per line."""
    target = join(new_workspace(spark, "export"), "ticks")
    files.export_jsonl(_silver(spark, source_dir), target, rows_per_file=25)
    # Spark plans a task for every few small files, which would cost more than reading them.
    return files.read_jsonl_files(spark, target).coalesce(4 * spark.sparkContext.defaultParallelism)


# Preparing feeds and labelled test sets --------------------------------------


def number_ticks(spark: SparkSession, source_dir: str) -> DataFrame:
    return prepare.number_ticks(table(spark, source_dir, "trade_prints"))


def with_quotes(spark: SparkSession, source_dir: str) -> DataFrame:
    return prepare.with_quotes(table(spark, source_dir, "trade_prints"))


def with_exchange(spark: SparkSession, source_dir: str) -> DataFrame:
    return prepare.with_exchange(table(spark, source_dir, "trade_prints"), table(spark, source_dir, "instruments"))


def _tick_fields(spark: SparkSession, source_dir: str) -> DataFrame:
    return _silver(spark, source_dir).select(*TICK_FIELDS)


def inject_price_jumps(spark: SparkSession, source_dir: str) -> DataFrame:
    return prepare.inject_price_jumps(_tick_fields(spark, source_dir))


def inject_volume_spikes(spark: SparkSession, source_dir: str) -> DataFrame:
    return prepare.inject_volume_spikes(_tick_fields(spark, source_dir))


def inject_wide_spreads(spark: SparkSession, source_dir: str) -> DataFrame:
    return prepare.inject_wide_spreads(_tick_fields(spark, source_dir))


def inject_delays(spark: SparkSession, source_dir: str) -> DataFrame:
    return prepare.inject_delays(_tick_fields(spark, source_dir))


def inject_duplicates(spark: SparkSession, source_dir: str) -> DataFrame:
    return prepare.inject_duplicates(_tick_fields(spark, source_dir))


def make_labelled_ticks(spark: SparkSession, source_dir: str) -> DataFrame:
    """Builds the labelled feed from trade_prints, writes it as JSON-line
    files to a fresh landing folder and returns the ticks."""
    ticks = prepare.make_labelled_ticks(table(spark, source_dir, "trade_prints"), table(spark, source_dir, "instruments"))
    landing = join(new_workspace(spark, "labelled-feed"), "landing")
    files.export_jsonl(ticks, landing, rows_per_file=500)
    return ticks


# Incremental maintenance ----------------------------------------------------


def _increment_clock(spark: SparkSession, source_dir: str) -> tuple[datetime, datetime]:
    """(t0, now): the raw table's clock and an hour after it, when the newly
    landed files are merged."""
    t0 = data_clock(spark, source_dir)
    return t0, t0 + timedelta(hours=1)


def _landed_increment(spark: SparkSession, source_dir: str, now: datetime) -> DataFrame:
    return files.file_envelope(table(spark, source_dir, "tick_lines"), now)


def _merge_namespace(spark: SparkSession, name: str) -> tuple[str, str]:
    root = new_workspace(spark, name)
    namespace = "tidemark_" + root.rsplit("-", 1)[-1]
    with current_namespace_kept(spark):
        ensure_namespace(spark, namespace, root)
    return root, namespace


def merge_silver_increment(spark: SparkSession, source_dir: str) -> DataFrame:
    """Stores the clean table as of the raw table's clock, then upserts the
    landed files into it by event id, rewriting only the dates they change."""
    t0, now = _increment_clock(spark, source_dir)
    root, namespace = _merge_namespace(spark, "merge-clean")
    name = qualified(namespace, CLEAN_TABLE)
    dated_tables.create_dated_table(clean.clean_ticks(raw_ticks(spark, source_dir), t0), name, "event_time", join(root, "clean"))
    dated_tables.merge_clean_table(spark, name, _landed_increment(spark, source_dir, now), now, join(root, "clean-merges"))
    return spark.table(name).select(*SILVER_COLUMNS)


def merge_kpis_increment(spark: SparkSession, source_dir: str) -> DataFrame:
    """Stores the derived tables as of the raw table's clock, then brings them up
    to date from the landed files: only the KPI windows that these touch change."""
    t0, now = _increment_clock(spark, source_dir)
    root, namespace = _merge_namespace(spark, "merge-kpis")
    where = updates.Deployment(namespace, root)
    with current_namespace_kept(spark):
        updates.create_tables(spark, raw_ticks(spark, source_dir), where, t0)
    updates.update_tables(spark, _landed_increment(spark, source_dir, now), where, now)
    return spark.table(where.table(KPI_TABLE)).select(*KPI_COLUMNS)


def kpi_change_feed(spark: SparkSession, source_dir: str) -> DataFrame:
    """KPI rows the landed files insert, change or remove."""
    from tidemark.plans.incremental import increment_change_feed

    t0, now = _increment_clock(spark, source_dir)
    root = new_workspace(spark, "change-feed")
    path = join(root, "clean")
    clean.clean_ticks(raw_ticks(spark, source_dir), t0).write.parquet(path)
    silver = spark.read.parquet(path)
    return increment_change_feed(silver, _landed_increment(spark, source_dir, now), now)


# Learned detectors ------------------------------------------------------------


def price_jump_model(spark: SparkSession, source_dir: str) -> DataFrame:
    from tidemark.operators.models import price_jump_model as fit_and_score

    return fit_and_score(_silver(spark, source_dir))


def symbol_clusters(spark: SparkSession, source_dir: str) -> DataFrame:
    from tidemark.operators import models

    now = data_clock(spark, source_dir)
    silver = stored(_silver(spark, source_dir, now), "profiled-ticks")
    profiles = models.symbol_profiles(silver, anomalies.detect_anomalies(silver, now=now))
    return models.symbol_clusters(profiles)


def volume_forecast(spark: SparkSession, source_dir: str) -> DataFrame:
    from tidemark.operators import models

    now = data_clock(spark, source_dir)
    return models.volume_forecast(kpis.symbol_kpis(_silver(spark, source_dir, now), now=now))
