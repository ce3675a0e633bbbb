"""Column expressions shared by the tick operators.

Everything here returns a ``pyspark.sql.Column`` built from Spark built-ins, so
it stays inside whole-stage code generation. Text is gated by a pattern before
it is cast: a plain cast accepts more than the tick contract allows (date-only
strings, ``1.5d``, ``10.5`` truncated to a bigint under legacy casting), and a
gated ``try_cast`` turns every other spelling into NULL instead of failing the
job under ANSI mode.
"""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql import types as T

# ISO-8601 date-time as the feed sends it: 'T' or a space, an optional fraction
# of up to six digits, then 'Z', a +HH:MM / +HHMM / +HH offset, or no zone (UTC).
ISO_INSTANT_PATTERN = r"^\d{4}-\d{2}-\d{2}[T ]\d{2}:\d{2}:\d{2}(\.\d{1,6})?(Z|[+-]\d{2}(:?\d{2})?)?\z"
ZONE_SUFFIX_PATTERN = r":\d{2}(\.\d{1,6})?(Z|[+-]\d{2}(:?\d{2})?)\z"
# The producer's canonical spelling: literal T, six fraction digits, literal Z.
MICROS_Z_PATTERN = r"^\d{4}-\d{2}-\d{2}T\d{2}:\d{2}:\d{2}\.\d{6}Z\z"
# Decimal or scientific notation, as JSON writes numbers.
DECIMAL_PATTERN = r"^[+-]?(\d+(\.\d*)?|\.\d+)([eE][+-]?\d+)?\z"
# Non-finite spellings a producer may send as quoted text.
NON_FINITE_PATTERN = r"^(?i)[+-]?(nan|inf|infinity)\z"
INTEGER_PATTERN = r"^[+-]?\d+\z"
BLANK_PATTERN = r"^\s*$"

# Sums of prices and notionals are added up as decimals of this type, so that
# the result does not depend on partitioning or on the order rows arrive in.


def col(c: str | Column) -> Column:
    return F.col(c) if isinstance(c, str) else c


def clock(now: datetime | Column | None) -> Column:
    """The processing time as a column: a fixed instant, or the query's own
    ``current_timestamp()`` (one value per query or micro-batch)."""
    if now is None:
        return F.current_timestamp()
    if isinstance(now, Column):
        return now
    return F.lit(now).cast("timestamp")


def iso_instant(c: str | Column) -> Column:
    """ISO-8601 text to an instant; zoneless text is read as UTC whatever the
    session time zone is. Anything else, impossible dates included, is NULL."""
    c = col(c)
    zoned = F.when(c.rlike(ZONE_SUFFIX_PATTERN), c).otherwise(F.concat(c, F.lit("Z")))
    return F.when(c.rlike(ISO_INSTANT_PATTERN), zoned.try_cast("timestamp"))


def micros_z_instant(c: str | Column) -> Column:
    """Instant of text in exactly the ``yyyy-MM-ddTHH:mm:ss.SSSSSSZ`` form."""
    c = col(c)
    return F.when(c.rlike(MICROS_Z_PATTERN), c.try_cast("timestamp"))


def text_to_double(c: str | Column) -> Column:
    """Number text to double; NaN and infinities survive, other text is NULL."""
    c = col(c)
    return F.when(c.rlike(DECIMAL_PATTERN) | c.rlike(NON_FINITE_PATTERN), c.try_cast("double"))


def text_to_bigint(c: str | Column) -> Column:
    """Whole-number text to bigint; fractions and out-of-range values are NULL."""
    c = col(c)
    return F.when(c.rlike(INTEGER_PATTERN), c.try_cast("bigint"))


def is_finite(c: str | Column) -> Column:
    c = col(c)
    return ~F.isnan(c) & (F.abs(c) != F.lit(float("inf")))


def finite_or_null(c: str | Column) -> Column:
    c = col(c)
    return F.when(is_finite(c), c)


def is_blank(c: str | Column) -> Column:
    return col(c).rlike(BLANK_PATTERN)


def epoch_seconds(ts: str | Column) -> Column:
    """Whole epoch seconds, truncating the fraction (floor)."""
    return F.unix_seconds(col(ts))


def utc_date(ts: str | Column) -> Column:
    """UTC calendar date of an instant, independent of the session time zone."""
    return F.date_from_unix_date(F.floor(F.unix_seconds(col(ts)) / 86400).cast("int"))


def utc_floor(ts: str | Column, seconds: int) -> Column:
    """Start of the UTC bucket of ``seconds`` that holds the instant."""
    return F.timestamp_seconds(F.floor(F.unix_seconds(col(ts)) / seconds) * seconds)


def exact_sum(c: str | Column) -> Column:
    """Sum of a double column; NULL if it has no value.

    A value is cut into its whole part, eight decimal places, and what is left
    beyond its own rounding error. Their sums are sums of integers, so they don't
    depend on the order of rows, and decimal amounts add up exactly. The few values
    of ten digits and more, or below a millionth, are added up as doubles, so
    every value counts."""
    c = col(c)
    holds = ((F.abs(c) < F.lit(2.0**33)) & (F.abs(c) >= F.lit(2.0**-20))) | (c == F.lit(0.0))
    whole = F.floor(c)
    places = F.rint((c - whole) * F.lit(1e8))
    left = (c - whole) - places / F.lit(1e8)
    beyond = F.when(F.abs(left) > F.abs(c) * F.lit(1e-15), F.rint(left * F.lit(2.0**64)))
    scales = ((whole, 1.0), (places, 1e8), (beyond, 2.0**64))
    sums = [F.coalesce(F.sum(F.when(holds, part.cast("bigint"))).cast("double"), F.lit(0.0)) / F.lit(scale) for part, scale in scales]
    outside = F.coalesce(F.sum(F.when(~holds, c)), F.lit(0.0))
    return F.when(F.count(c) > 0, sums[0] + (sums[1] + sums[2]) + outside)


def total(c: str | Column) -> Column:
    """Sum of a bigint column; NULL, not an error, where it exceeds a bigint."""
    return F.try_sum(col(c))


def within(value: Column, low: Column, high: Column) -> Column:
    """``value`` limited to [low, high]. A mean of values in a range lies in
    that range; converting an exact decimal sum to double and dividing can
    land one unit in the last place outside it, which this undoes."""
    return F.least(F.greatest(value, low), high)


def exact_mean(c: str | Column) -> Column:
    """Mean of the non-NULL values, summed exactly; NULL when there are none."""
    c = col(c)
    return within(exact_sum(c) / F.count(c), F.min(c), F.max(c))


def notional_sum(price: str | Column, volume: str | Column) -> Column:
    """Sum of price times volume."""
    return exact_sum(col(price) * col(volume).cast("double"))


def vwap(price: str | Column = "price", volume: str | Column = "volume") -> Column:
    """Volume-weighted average price: sum(price * volume) / sum(volume),
    within the group's price range."""
    return within(notional_sum(price, volume) / F.sum(col(volume).cast("double")), F.min(col(price)), F.max(col(price)))


def json_object(text: str | Column, schema: T.StructType, quoted_infinities: bool = False) -> Column:
    """The text as a struct if it is one JSON object and nothing else, else NULL.

    A JSON reader stops at the end of the first value. The text is therefore
    read as the first of two array elements, the second being a mark of ours:
    text after the object, or a second object, makes the array differ."""
    marked = T.StructType([*schema.fields, T.StructField("_end", T.StringType())])
    options = {"allowSingleQuotes": "false", "allowNonNumericNumbers": str(quoted_infinities).lower()}
    read = F.from_json(F.concat(F.lit("["), col(text), F.lit(',{"_end":"."}]')), T.ArrayType(marked), options)
    alone = F.transform(F.array(read), lambda a: F.when((F.size(a) == 2) & (F.get(a, F.lit(1))["_end"] == "."), F.get(a, F.lit(0))))
    return F.get(alone, F.lit(0))


def is_json_object(text: str | Column) -> Column:
    """Whether the text is one JSON object and nothing else; false for NULL."""
    return json_object(text, T.StructType([])).isNotNull()


def tick_order() -> list[Column]:
    """Total order of a symbol's ticks, as plain expressions: event time, then
    sequence number with NULL as -1, then event id."""
    return [F.col("event_time"), F.coalesce(F.col("sequence_number"), F.lit(-1)), F.col("event_id")]


def tick_order_key() -> Column:
    """The same order as one struct, for ``max_by`` / ``min_by``."""
    return F.struct(
        F.col("event_time"),
        F.coalesce(F.col("sequence_number"), F.lit(-1)).alias("seq"),
        F.col("event_id"),
    )
