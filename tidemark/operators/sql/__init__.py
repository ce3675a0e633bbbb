"""Plain-SQL statements of what the batch jobs return, for DuckDB.

Each ``<job>.sql`` file restates one job's result over the source tables
registered as views under their own names (``bronze_ticks``, ``instruments``
...). Shared steps live in their own files and are named for what they hold:
``raw_rows`` (timestamps as UTC), ``tick_texts`` (the eleven keys as text),
``typed_rows``, ``valid_rows``, ``clean_rows``, ``anomaly_rows``,
``kpi_rows``, ``health_rows``, ``bar_rows`` (one-minute OHLCV bars) and
``clock`` (the newest ingestion time, the
jobs' processing clock). ``statement`` prefixes a job's query with the shared
steps it uses, as common table expressions.

The statements are written independently of the DataFrame code so that the
two can be compared row for row.
"""

from __future__ import annotations

import re
from functools import cache
from pathlib import Path

HERE = Path(__file__).parent

SHARED_STEPS = [
    "clock",
    "raw_rows",
    "tick_texts",
    "typed_rows",
    "valid_rows",
    "clean_rows",
    "anomaly_rows",
    "kpi_rows",
    "health_rows",
    "bar_rows",
]


@cache
def _text(name: str) -> str:
    return (HERE / f"{name}.sql").read_text().strip().rstrip(";")


def _uses(text: str) -> set[str]:
    return {step for step in SHARED_STEPS if re.search(rf"\b{step}\b", text)}


def _substitutions(body: str) -> dict[str, str]:
    """Header lines ``-- with <step> = <file>`` run the shared steps over a
    different relation, e.g. the raw table plus newly landed rows."""
    found = re.findall(r"^--\s*with\s+(\w+)\s*=\s*(\w+)\s*$", body, re.M)
    return {step: source for step, source in found}


def statement(name: str) -> str:
    """The complete statement for job ``name``."""
    body = _text(name)
    swaps = _substitutions(body)

    def text(step: str) -> str:
        return _text(swaps.get(step, step))

    needed: set[str] = set()
    pending = _uses(body)
    while pending:
        step = pending.pop()
        if step not in needed:
            needed.add(step)
            pending |= _uses(text(step)) - needed
    ordered = [step for step in SHARED_STEPS if step in needed]
    if not ordered:
        return body
    ctes = ",\n".join(f"{step} AS (\n{text(step)}\n)" for step in ordered)
    return f"WITH {ctes}\n{body}"


def available() -> list[str]:
    """Jobs that have a statement (files named ``*_source`` only feed others)."""
    return sorted(
        p.stem for p in HERE.glob("*.sql") if p.stem not in SHARED_STEPS and not p.stem.endswith("_source")
    )
