"""Per-key ordered scans that do not put a whole key into one task.

A ``Window.partitionBy("symbol")`` sends every tick of a symbol to one task,
and a single symbol can carry a large share of the feed. These helpers window
over (key, bucket) instead, where the bucket is a coarse, order-preserving
function of the sort key (an hour of event time, a block of sequence numbers),
and then stitch bucket boundaries from a per-bucket summary table that has
one row per key and bucket.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

BUCKET = "_bucket"

# Bucket sizes for the ordered scans. A bucket is processed by one task, so
# size it for the busiest key: one minute of the busiest symbol must fit in a
# task (at roughly 10^6 ticks per second that is a few GB, which the window
# operator spills). The per-bucket summary has one row per key and bucket,
# about the size of the minute KPI table.
ORDER_BUCKET_SECONDS = 60
ORDER_BLOCK = 10_000


def with_previous(
    df: DataFrame,
    keys: list[str],
    bucket: Column,
    order: list[Column],
    values: list[str],
    prefix: str = "previous_",
) -> DataFrame:
    """Adds ``<prefix><value>``: the value of the preceding row of the same
    key in ``order``, NULL for the key's first row.

    ``bucket`` must not decrease along ``order`` within a key. Rows are
    ordered within (key, bucket); the first row of a bucket takes the last
    row of the key's nearest earlier non-empty bucket.
    """
    order_key = F.struct(*[o.alias(f"_o{i}") for i, o in enumerate(order)])
    framed = df.withColumn(BUCKET, bucket)
    inner = Window.partitionBy(*keys, BUCKET).orderBy(*order)
    lagged = framed.withColumns(
        {f"{prefix}{v}": F.lag(v).over(inner) for v in values}
        | {"_first_in_bucket": F.row_number().over(inner) == 1}
    )
    lasts = framed.groupBy(*keys, BUCKET).agg(
        *[F.max_by(F.col(v), order_key).alias(f"_last_{v}") for v in values]
    )
    across = Window.partitionBy(*keys).orderBy(BUCKET)
    carried = lasts.select(
        *keys, BUCKET, *[F.lag(f"_last_{v}").over(across).alias(f"_carry_{v}") for v in values]
    )
    joined = lagged.join(carried, on=[*keys, BUCKET], how="left")
    return joined.withColumns(
        {
            f"{prefix}{v}": F.when(F.col("_first_in_bucket"), F.col(f"_carry_{v}")).otherwise(
                F.col(f"{prefix}{v}")
            )
            for v in values
        }
    ).select(*df.columns, *[f"{prefix}{v}" for v in values])


def with_neighbours(df: DataFrame, keys: list[str], bucket: Column, order: list[Column], value: str) -> DataFrame:
    """Adds ``previous_<value>`` and ``next_<value>``: the value of the row before
    and of the row after, of the same key in ``order``; NULL at the key's ends.
    Rows are sorted once for both. ``bucket`` is as in ``with_previous``."""
    order_key = F.struct(*[o.alias(f"_o{i}") for i, o in enumerate(order)])
    framed = df.withColumn(BUCKET, bucket)
    inner = Window.partitionBy(*keys, BUCKET).orderBy(*order)
    sides = {"previous": F.lag, "next": F.lead}
    beside = framed.withColumns({f"_{side}": step(F.struct(value)).over(inner) for side, step in sides.items()})
    ends = framed.groupBy(*keys, BUCKET).agg(
        F.max_by(value, order_key).alias("_last"), F.min_by(value, order_key).alias("_first")
    )
    across = Window.partitionBy(*keys).orderBy(BUCKET)
    carried = ends.select(
        *keys, BUCKET, F.lag("_last").over(across).alias("_carry_previous"), F.lead("_first").over(across).alias("_carry_next")
    )
    found = {
        f"{side}_{value}": F.when(F.col(f"_{side}").isNull(), F.col(f"_carry_{side}")).otherwise(F.col(f"_{side}")[value])
        for side in sides
    }
    return beside.join(carried, on=[*keys, BUCKET], how="left").withColumns(found).select(*df.columns, *found)


def with_running_max(
    df: DataFrame,
    keys: list[str],
    bucket: Column,
    order: list[Column],
    value: str,
    name: str,
) -> DataFrame:
    """Adds ``name``: the largest non-NULL ``value`` at or before each row of
    the same key in ``order``, using the same bucket stitching."""
    framed = df.withColumn(BUCKET, bucket)
    inner = Window.partitionBy(*keys, BUCKET).orderBy(*order).rowsBetween(Window.unboundedPreceding, 0)
    running = framed.withColumn(name, F.max(value).over(inner))
    per_bucket = framed.groupBy(*keys, BUCKET).agg(F.max(value).alias("_bucket_max"))
    earlier = Window.partitionBy(*keys).orderBy(BUCKET).rowsBetween(Window.unboundedPreceding, -1)
    carried = per_bucket.select(*keys, BUCKET, F.max("_bucket_max").over(earlier).alias("_carry"))
    joined = running.join(carried, on=[*keys, BUCKET], how="left")
    return joined.withColumn(name, F.greatest(F.col(name), F.col("_carry"))).select(*df.columns, name)


def with_row_number(
    df: DataFrame,
    keys: list[str],
    bucket: Column,
    order: list[Column],
    name: str,
) -> DataFrame:
    """Adds ``name``: 1, 2, ... per key in ``order``, computed per bucket plus
    the row count of the key's earlier buckets."""
    framed = df.withColumn(BUCKET, bucket)
    inner = Window.partitionBy(*keys, BUCKET).orderBy(*order)
    numbered = framed.withColumn(name, F.row_number().over(inner).cast("bigint"))
    counts = framed.groupBy(*keys, BUCKET).agg(F.count(F.lit(1)).alias("_n"))
    earlier = Window.partitionBy(*keys).orderBy(BUCKET).rowsBetween(Window.unboundedPreceding, -1)
    offsets = counts.select(*keys, BUCKET, F.coalesce(F.sum("_n").over(earlier), F.lit(0)).alias("_offset"))
    joined = numbered.join(offsets, on=[*keys, BUCKET], how="left")
    return joined.withColumn(name, F.col(name) + F.col("_offset")).select(*df.columns, name)
