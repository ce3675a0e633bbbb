"""Ingest and refresh with one command.

    python -m tidemark.feed files --landing /shared/landing --root /shared/market --namespace main.market
    python -m tidemark.feed broker --servers broker-1:9092 --user feed --root /shared/market --namespace main.market

Lands what is new in the landing folder or the topic in the raw table, rebuilds
the clean and dashboard tables, and prints every table's row count. The next run
with the same root goes on where this one stopped. The broker's password is
best given in the environment variable TICK_FEED_PASSWORD, as other users of a
machine can see a command's arguments; it is never printed.
"""

from __future__ import annotations

import argparse
import os
import sys
from datetime import datetime, timezone

from pyspark.sql import DataFrame, SparkSession

from tidemark.plans.pipeline import Layout, ingest_and_refresh, validation_checks
from tidemark.plans.refresh import Thresholds
from tidemark.schemas import DEFAULT_TOPIC
from tidemark.session import get_session
from tidemark.sources.kafka import read_kafka
from tidemark.sources.tables import current_namespace_kept

PASSWORD_VARIABLE = "TICK_FEED_PASSWORD"


def instant(text: str) -> datetime:
    """An ISO-8601 time; UTC if it names no offset."""
    value = datetime.fromisoformat(text)
    return value if value.tzinfo else value.replace(tzinfo=timezone.utc)


def arguments() -> argparse.ArgumentParser:
    usual = Thresholds()
    parser = argparse.ArgumentParser(prog="python -m tidemark.feed", description="Land new ticks and refresh all tables.")
    parser.add_argument("source", choices=["files", "broker"])
    parser.add_argument("--root", required=True, help="folder for tables and checkpoints, shared by all executors")
    parser.add_argument("--namespace", required=True, help="schema or catalog.schema; created if missing")
    parser.add_argument("--landing", help="folder of JSON-line files")
    parser.add_argument("--servers", help="broker bootstrap servers")
    parser.add_argument("--topic", default=DEFAULT_TOPIC)
    parser.add_argument("--user")
    parser.add_argument("--password", default=os.environ.get(PASSWORD_VARIABLE), help=f"default: ${PASSWORD_VARIABLE}")
    parser.add_argument("--security-protocol", default="SASL_SSL")
    parser.add_argument("--sasl-mechanism", default="PLAIN")
    parser.add_argument("--raw-format", default="parquet", help="format of the raw table, such as parquet, orc or delta")
    parser.add_argument("--table-format", default="parquet", help="format of the four derived tables")
    parser.add_argument("--list-batches", action="store_true", help="keep a list of the raw table's batches in the catalog, for stores that can't move a folder in one step")
    parser.add_argument("--volume-threshold", type=float, default=usual.volume)
    parser.add_argument("--spread-threshold", type=float, default=usual.spread_ratio)
    parser.add_argument("--delay-threshold", type=float, default=usual.delay_seconds, help="seconds")
    parser.add_argument("--now", type=instant, help="time to stamp rows with; default: the present")
    return parser


def run(spark: SparkSession, argv: list[str]) -> DataFrame:
    """Runs the command in a session and returns ``table_name, row_count``."""
    parser = arguments()
    args = parser.parse_args(argv)
    if args.source == "files" and not args.landing:
        parser.error("files need --landing")
    if args.list_batches and args.raw_format == "delta":
        parser.error("a delta table lists its own files; leave out --list-batches")
    records = None
    if args.source == "broker":
        security = {"security_protocol": args.security_protocol, "sasl_mechanism": args.sasl_mechanism}
        records = read_kafka(spark, args.servers, args.topic, args.user, args.password, **security)
    landing = args.landing if args.source == "files" else None
    layout = Layout(args.root, args.namespace, args.raw_format, args.table_format, args.list_batches)
    thresholds = Thresholds(args.volume_threshold, args.spread_threshold, args.delay_threshold)
    with current_namespace_kept(spark):
        ingest_and_refresh(spark, layout, landing, records, args.topic, args.now, thresholds)
        return validation_checks(spark, args.namespace).select("table_name", "row_count")


if __name__ == "__main__":
    run(get_session(app_name="tidemark-feed"), sys.argv[1:]).show(truncate=False)
