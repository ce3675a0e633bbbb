"""Hand-made raw rows covering the cleaning and alerting edge cases.

All messages are made up for the tests. Times are on 2024-01-01 UTC; the
producer time of each valid message equals its ingestion time.
"""

from __future__ import annotations

import json
from datetime import datetime, timezone

from pyspark.sql import DataFrame, SparkSession

from tidemark.schemas import RAW_SCHEMA


def at(hms: str) -> datetime:
    return datetime.fromisoformat(f"2024-01-01T{hms}").replace(tzinfo=timezone.utc)


NOW = at("10:06:00")


def _tick(event_id, symbol, event_time, price, volume, bid, ask, seq, hint, ingested):
    msg = {"event_id": event_id, "symbol": symbol, "event_time": f"2024-01-01T{event_time}",
           "price": price, "volume": volume}
    if bid is not None:
        msg["bid"] = bid
        msg["ask"] = ask
    msg.update({"exchange": "NASDAQ", "sequence_number": seq,
                "producer_time": f"2024-01-01T{ingested}Z", "anomaly_hint": hint})
    return msg, ingested


def edge_messages() -> list[tuple[str, str]]:
    valid = [
        _tick("a1", "AAPL", "10:00:00.000000Z", 100, 100, 99.5, 100.5, 1, "normal", "10:00:01"),
        _tick("a1", "AAPL", "10:00:00.000000Z", 100, 100, 99.5, 100.5, 1, "duplicate_event", "10:00:02"),
        _tick("a2", "AAPL", "10:00:59.900000Z", 110, 300, 109.5, 110.5, 2, "price_jump", "10:01:00.100000"),
        _tick("a3", "AAPL", "10:01:00Z", 100, 10000, 99, 101, 3, "wide_spread", "10:02:00"),
        _tick("a4", "AAPL", "12:01:00+02:00", "102", "9999", None, None, 4, "normal", "10:01:59"),
        _tick("m1", "MSFT", "10:00:30.000000Z", 400, 10, 400.5, 399.5, 1, "normal", "10:00:29"),
    ]
    rows = [(json.dumps(m, separators=(",", ":")), ingested) for m, ingested in valid]
    base, _ = _tick("r0", "AAPL", "10:03:00.000000Z", 100, 100, 99.5, 100.5, 9, "normal", "10:03:01")
    defects = [
        {"event_id": "r1", "price": 0},
        {"event_id": "r2", "volume": -5},
        {"event_id": "r3", "price": "abc"},
        {"event_id": "r4", "event_time": "junk"},
        {"event_id": None},
        {"event_id": "r6", "symbol": None},
        {"event_id": "r7", "volume": 10.5},
        {"event_id": "r8", "price": "NaN"},
    ]
    for change in defects:
        msg = {**base, **change}
        msg = {k: v for k, v in msg.items() if v is not None}
        rows.append((json.dumps(msg, separators=(",", ":")), "10:03:01"))
    rows.append(("{bad", "10:03:01"))
    return rows


def edge_raw(spark: SparkSession) -> DataFrame:
    data = [
        (None, None, None, at(ingested), None, text, at(ingested), "files")
        for text, ingested in edge_messages()
    ]
    return spark.createDataFrame(data, RAW_SCHEMA)
