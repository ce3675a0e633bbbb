"""A refresh that publishes its tables only if they pass their checks.

Every refresh builds its four tables in a version folder of its own. An empty
marker file, made in one step, publishes the whole version; readers take the
newest version that has one. So they see four tables of the same refresh, and a
refresh that fails its checks, or stops halfway, changes nothing for them.
"""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidemark.operators.anomalies import detect_anomalies
from tidemark.operators.clean import clean_ticks
from tidemark.operators.health import market_health
from tidemark.operators.kpis import symbol_kpis
from tidemark.plans.refresh import Thresholds, utc_now
from tidemark.schemas import ANOMALY_TABLE, CLEAN_TABLE, HEALTH_TABLE, KPI_TABLE
from tidemark.sources.tables import file_system, join

MARKER = "_PUBLISHED"


def _versions(spark: SparkSession, root: str, inside: str = "") -> list[str]:
    store, pattern = file_system(spark, join(root, "version-*", inside) if inside else join(root, "version-*"))
    found = [str(status.getPath().toString()) for status in store.globStatus(pattern) or []]
    return sorted(path.removesuffix("/" + inside) if inside else path for path in found)


def published(spark: SparkSession, root: str) -> dict[str, DataFrame]:
    """The published tables by name, all of one refresh; none before the first."""
    versions = _versions(spark, root, MARKER)
    names = (CLEAN_TABLE, KPI_TABLE, ANOMALY_TABLE, HEALTH_TABLE) if versions else ()
    return {name: spark.read.parquet(join(versions[-1], name)) for name in names}


def guarded_refresh(
    spark: SparkSession, raw: DataFrame, root: str, now: datetime | None = None, thresholds: Thresholds = Thresholds()
) -> DataFrame:
    """Builds the clean, KPI, anomaly and health tables from ``raw`` and publishes
    them under ``root`` if all checks pass.

    Returns ``check_name, expected, actual, passed, published``: no published tick
    is lost, event ids are unique, and the other tables account for every tick and
    anomaly. Run one refresh at a time; a second one beside it fails."""
    now = now or utc_now()
    before = published(spark, root)
    last = _versions(spark, root)
    number = int(last[-1].rsplit("-", 1)[-1]) + 1 if last else 1
    version = join(root, f"version-{number:09d}")

    def built(table: DataFrame, name: str) -> DataFrame:
        table.write.mode("errorifexists").parquet(join(version, name))
        return spark.read.parquet(join(version, name))

    silver = built(clean_ticks(raw, now), CLEAN_TABLE)
    kpis = built(symbol_kpis(silver, now=now), KPI_TABLE)
    found = detect_anomalies(silver, thresholds.volume, thresholds.spread_ratio, thresholds.delay_seconds, now)
    anomalies = built(found, ANOMALY_TABLE)
    health = built(market_health(silver, anomalies, now), HEALTH_TABLE)

    total = health.agg(F.sum("total_events"), F.sum("total_anomalies")).first()
    ticks, alerts = silver.count(), anomalies.count()
    counts = {
        "no_lost_ticks": (before[CLEAN_TABLE].count() if before else 0, ticks),
        "unique_ids": (ticks, silver.select("event_id").distinct().count()),
        "kpi_ticks": (ticks, kpis.agg(F.sum("trade_count")).first()[0] or 0),
        "health_ticks": (ticks, total[0] or 0),
        "health_anomalies": (alerts, total[1] or 0),
    }
    checks = [(name, a, b, b >= a if name == "no_lost_ticks" else a == b) for name, (a, b) in counts.items()]
    good = all(passed for *_, passed in checks)
    if good:
        store, marker = file_system(spark, join(version, MARKER))
        store.create(marker, False).close()
    columns = "check_name string, expected bigint, actual bigint, passed boolean, published boolean"
    return spark.createDataFrame([(*check, good) for check in checks], columns)
