"""Row-set comparison of a Spark DataFrame with a DuckDB statement over the
same Parquet tables."""

from __future__ import annotations

import datetime as dt
import decimal
import math
from collections import Counter
from pathlib import Path

import duckdb

TABLES = ["bronze_ticks", "tick_lines", "tick_records", "trade_prints", "instruments"]


def duckdb_rows(source_dir: str, sql: str) -> tuple[list[str], list[tuple]]:
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for name in TABLES:
        path = Path(source_dir) / f"{name}.parquet"
        if path.exists():
            con.execute(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{path}')")
    cur = con.execute(sql)
    cols = [d[0] for d in cur.description]
    return cols, cur.fetchall()


def _value(v, digits: int):
    if isinstance(v, float):
        if math.isnan(v):
            return "nan"
        if math.isinf(v):
            return v
        if v == 0:
            return 0.0
        return float(f"{v:.{digits}g}")
    if isinstance(v, decimal.Decimal):
        return _value(float(v), digits)
    if isinstance(v, dt.datetime):
        if v.tzinfo is not None:
            v = v.astimezone(dt.timezone.utc).replace(tzinfo=None)
        return v
    if isinstance(v, (bytes, bytearray)):
        return bytes(v)
    if isinstance(v, list):
        return tuple(_value(x, digits) for x in v)
    return v


def normalize(rows, digits: int = 12) -> Counter:
    return Counter(tuple(_value(v, digits) for v in row) for row in rows)


def diff(spark_rows, duck_rows, digits: int = 12, show: int = 5) -> str:
    """Empty when the two row multisets agree, else a short report."""
    a, b = normalize(spark_rows, digits), normalize(duck_rows, digits)
    if a == b:
        return ""
    only_a, only_b = a - b, b - a
    lines = [f"spark rows {sum(a.values())}, duckdb rows {sum(b.values())}"]
    lines += [f"  only spark: {r}" for r in list(only_a)[:show]]
    lines += [f"  only duckdb: {r}" for r in list(only_b)[:show]]
    return "\n".join(lines)
