"""Late ticks against a rebuild per refresh, and fields of hand-made messages."""

import json
from datetime import datetime, timedelta, timezone

from tidemark.operators import feed_review
from tidemark.schemas import RAW_SCHEMA

START = datetime(2024, 1, 1, 9, tzinfo=timezone.utc)


def raw_rows(spark, messages):
    rows = [(None, None, None, at, None, text, at, "files") for at, text in messages]
    return spark.createDataFrame(rows, RAW_SCHEMA)


def test_fields_and_types_as_sent(spark):
    texts = ['{"price":1.5,"Price":"1","x":null,"o":{"inner":1},"l":[1]}', '{"price":"2","price":3,"b":true}', '{"price":"4"}', '{"price":5} junk', "[1]", None]
    day = START.date()
    later = [(START + timedelta(days=1), '{"price":7e2}')]
    found = feed_review.feed_schema_drift(raw_rows(spark, [(START, t) for t in texts] + later)).collect()
    counts = {(r["ingestion_date"], r["field"], r["json_type"]): r["messages"] for r in found}
    assert counts == {
        (day, "price", "number"): 2, (day, "price", "string"): 1, (day, "Price", "string"): 1, (day, "x", "null"): 1,
        (day, "o", "object"): 1, (day, "l", "array"): 1, (day, "b", "boolean"): 1, (day + timedelta(days=1), "price", "number"): 1,
    }
    assert all(r["known"] == (r["field"] == "price") for r in found)
    assert {r["first_seen"] for r in found} == {day}
    assert {r["share"] for r in found if r["field"] == "price" and r["json_type"] == "number"} == {2 / 3, 1.0}
