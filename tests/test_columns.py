"""Pattern-gated casts and UTC buckets, row by row against expected values.
The odd spellings below are made up for the test."""

from datetime import datetime, timezone

import pytest
from pyspark.sql import functions as F

from tidemark.functions.columns import (
    iso_instant,
    micros_z_instant,
    text_to_bigint,
    text_to_double,
    utc_date,
    utc_floor,
)

UTC = timezone.utc


def naive(*args):
    return datetime(*args, tzinfo=UTC).replace(tzinfo=None)


INSTANTS = [
    ("2026-03-03T14:31:05.123456Z", naive(2026, 3, 3, 14, 31, 5, 123456)),
    ("2026-03-03T14:31:05Z", naive(2026, 3, 3, 14, 31, 5)),
    ("2026-03-03T14:31:05.123Z", naive(2026, 3, 3, 14, 31, 5, 123000)),
    ("2026-03-03 14:31:05.123456", naive(2026, 3, 3, 14, 31, 5, 123456)),
    ("2026-03-03T10:31:05.5-04:00", naive(2026, 3, 3, 14, 31, 5, 500000)),
    ("2026-03-03T16:31:05+02:00", naive(2026, 3, 3, 14, 31, 5)),
    ("2026-03-03T14:31:05+0000", naive(2026, 3, 3, 14, 31, 5)),
    ("2026-03-03", None),
    ("2026/03/03 14:31", None),
    ("1772548265", None),
    ("yesterday", None),
    ("", None),
    ("2026-02-30T00:00:00Z", None),
    ("2026-03-03T14:31:05.1234567Z", None),
    (" 2026-03-03T14:31:05Z", None),
    (None, None),
]


@pytest.mark.parametrize("zone", ["UTC", "America/New_York"])
def test_iso_instants_ignore_session_zone(spark, zone):
    spark.conf.set("spark.sql.session.timeZone", zone)
    try:
        df = spark.createDataFrame([(t,) for t, _ in INSTANTS], "t string")
        got = [r.u for r in df.select(F.unix_micros(iso_instant("t")).alias("u")).collect()]
    finally:
        spark.conf.set("spark.sql.session.timeZone", "UTC")
    epoch = datetime(1970, 1, 1)
    want = [None if e is None else int((e - epoch).total_seconds() * 1_000_000) for _, e in INSTANTS]
    assert got == want


def test_microsecond_pattern_only(spark):
    df = spark.createDataFrame([("2026-03-03T14:31:05.123456Z",), ("2026-03-03T14:31:05Z",), ("2026-03-03 14:31:05.123456Z",)], "t string")
    got = [r.p is not None for r in df.select(micros_z_instant("t").alias("p")).collect()]
    assert got == [True, False, False]


NUMBERS = [
    ("21.882", 21.882, None),
    ("100", 100.0, 100),
    ("1e3", 1000.0, None),
    ("-5", -5.0, -5),
    ("10.5", 10.5, None),
    ("1200.0", 1200.0, None),
    ("NaN", "nan", None),
    ("Infinity", float("inf"), None),
    ("-Infinity", float("-inf"), None),
    ("abc", None, None),
    ("1.5d", None, None),
    ("", None, None),
    ("9223372036854775808", 9.223372036854776e18, None),
    (None, None, None),
]


def test_number_text(spark):
    df = spark.createDataFrame([(t,) for t, _, _ in NUMBERS], "t string")
    rows = df.select(text_to_double("t").alias("d"), text_to_bigint("t").alias("b")).collect()
    for (text, want_d, want_b), row in zip(NUMBERS, rows):
        if want_d == "nan":
            assert row.d != row.d, text
        else:
            assert row.d == want_d, text
        assert row.b == want_b, text


def test_utc_buckets_ignore_session_zone(spark):
    spark.conf.set("spark.sql.session.timeZone", "Asia/Kolkata")
    try:
        df = spark.createDataFrame([(datetime(2026, 3, 3, 23, 59, 59, tzinfo=UTC),)], "ts timestamp")
        row = df.select(
            utc_date("ts").alias("d"), F.unix_seconds(utc_floor("ts", 3600)).alias("h")
        ).first()
    finally:
        spark.conf.set("spark.sql.session.timeZone", "UTC")
    assert str(row.d) == "2026-03-03"
    assert row.h == int(datetime(2026, 3, 3, 23, tzinfo=UTC).timestamp())


def test_command_line_lists_jobs():
    from tidemark.__main__ import job_names

    names = job_names()
    assert "kpi_trend" in names and "refresh_gold" in names and "raw_ticks" not in names
    assert len(names) >= 70
