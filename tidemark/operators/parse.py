"""From raw message text to tick fields.

``parse_ticks`` reads the eleven keys as text, ``typed_ticks`` adds the types,
and ``parse_ticks_strict`` is a diagnostic reader with native JSON types.

The JSON is parsed once per row. The parsed struct is flattened through
``inline_outer(array(...))``: a plain ``select("t.*")`` lets the optimizer copy
``from_json`` into every pushed-down predicate, while the generator keeps a
single parse and still emits one row (all NULLs) for a malformed message.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tidemark.functions.columns import (
    finite_or_null,
    iso_instant,
    is_json_object,
    json_object,
    micros_z_instant,
    text_to_bigint,
    text_to_double,
)
from tidemark.schemas import PROVENANCE, STRICT_TICK_SCHEMA, TEXT_TICK_SCHEMA, TICK_FIELDS


def parse_once(df: DataFrame, text: str, schema, keep: list[str]) -> DataFrame:
    """Parses ``text`` with ``schema`` once per row and returns the parsed
    fields followed by the ``keep`` columns. The whole parsed struct passes
    through the generator; selecting single fields of ``from_json`` directly
    would let the optimizer split it into one parse per field."""
    parsed = json_object(text, schema, quoted_infinities=schema == STRICT_TICK_SCHEMA).alias("_parsed")
    kept = [F.col(c).alias(f"_keep_{c}") for c in keep]
    return df.select(F.inline_outer(F.array(F.struct(parsed, *kept)))).select(
        *[F.col("_parsed").getField(name).alias(name) for name in schema.fieldNames()],
        *[F.col(f"_keep_{c}").alias(c) for c in keep],
    )


def _flatten(raw: DataFrame, schema, keep: list[str]) -> DataFrame:
    return parse_once(raw, "raw_json", schema, keep)


def parse_ticks(raw: DataFrame) -> DataFrame:
    """One row per raw row with the eleven tick keys as text plus provenance.

    A JSON string keeps its characters, a number is written as text, and a
    missing key, JSON null or a message that is not an object gives NULL.
    ``message_key`` and ``source_timestamp`` are dropped.
    """
    return _flatten(raw, TEXT_TICK_SCHEMA, PROVENANCE)


def parse_ticks_with_payload(raw: DataFrame) -> DataFrame:
    """``parse_ticks`` that also keeps ``raw_json`` (used to rank copies)."""
    return _flatten(raw, TEXT_TICK_SCHEMA, PROVENANCE + ["raw_json"])


def cast_numbers(parsed: DataFrame) -> DataFrame:
    """Price, bid and ask to double; volume and sequence number to bigint.

    Prices stay as sent, non-finite included, so validation can reject them;
    non-finite quotes become NULL. Volume and sequence number must be whole
    numbers ('10.5' is NULL). Text that is no such number is NULL."""
    return parsed.withColumns(
        {
            "price": text_to_double("price"),
            "volume": text_to_bigint("volume"),
            "bid": finite_or_null(text_to_double("bid")),
            "ask": finite_or_null(text_to_double("ask")),
            "sequence_number": text_to_bigint("sequence_number"),
        }
    )


def parse_times(parsed: DataFrame) -> DataFrame:
    """Event and producer times to instants: ISO-8601 with 'T' or a space,
    an optional fraction, and 'Z', an offset or no zone (read as UTC)."""
    return parsed.withColumns(
        {
            "event_time": iso_instant("event_time"),
            "producer_time": iso_instant("producer_time"),
        }
    )


def type_ticks(parsed: DataFrame) -> DataFrame:
    """Types the text fields of ``parse_ticks`` output (numbers, then times)."""
    return parse_times(cast_numbers(parsed))


def typed_ticks(raw: DataFrame) -> DataFrame:
    """Parsed and typed ticks, one per raw row, before validation."""
    return type_ticks(parse_ticks(raw))


def parse_ticks_strict(raw: DataFrame) -> DataFrame:
    """Diagnostic parse with native JSON types.

    Numeric keys accept only JSON numbers that fit their type (plus the quoted
    words NaN, Infinity and -Infinity for doubles); a quoted number is NULL here, unlike
    in ``parse_ticks``. ``ingestion_time`` is kept. The reader that knows these words
    takes them without quotes too, which is no JSON, so messages with such a word
    are checked again.
    """
    read = _flatten(raw, STRICT_TICK_SCHEMA, ["ingestion_time", "raw_json"])

    def as_spelled(name: str) -> Column:
        """The reader also takes words like +INF; infinite values are rare, so
        only their text is looked up again."""
        spelled = F.get_json_object("raw_json", f"$.{name}").isin("Infinity", "-Infinity")
        return F.when(F.abs(name) == float("inf"), F.when(spelled, F.col(name))).otherwise(F.col(name))

    spelled = read.withColumns({name: as_spelled(name) for name in ("price", "bid", "ask")})
    broken = F.col("raw_json").rlike("NaN|INF|Inf") & ~is_json_object("raw_json")
    return spelled.withColumns({name: F.when(~broken, F.col(name)) for name in STRICT_TICK_SCHEMA.fieldNames()}).drop("raw_json")


def preview_parsed_columns(strict: DataFrame) -> DataFrame:
    """Strict rows with the event time read by the fixed microsecond pattern."""
    return strict.select(
        "event_id",
        "symbol",
        "event_time",
        micros_z_instant("event_time").alias("parsed_event_time"),
        "price",
        "volume",
        "anomaly_hint",
    )


__all__ = [
    "TICK_FIELDS",
    "cast_numbers",
    "parse_times",
    "parse_ticks",
    "parse_ticks_strict",
    "parse_ticks_with_payload",
    "preview_parsed_columns",
    "type_ticks",
    "typed_ticks",
]
