"""Mixing a corpus's sources to target weights without sorting it.

Every document gets a hash value. Per source, sizes are summed into a
histogram over the hash range, and a threshold is placed so that the documents
below it add up to the source's budget. Only the bucket that the threshold
falls into is refined, with the next bits of the hash, until it holds hardly
more than one document. The mix is then a plain filter on the hash, so raising
a source's budget later keeps every document already taken.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tidemark.llm.stages import written

WORD = r"[^\x20\x09-\x0D]+"
LEVEL_BITS = 12
LEVELS = 4


def word_count(text: Column) -> Column:
    """Number of runs of characters other than ASCII white space; 0 for NULL."""
    return F.coalesce(F.regexp_count(text, F.lit(WORD)), F.lit(0)).cast("long")


def source_targets(
    sizes: DataFrame,
    weights: tuple[float, ...] = (3.0, 1.0, 2.0),
    share: float = 1.5,
    most_repeats: float = 2.0,
) -> DataFrame:
    """How many words each source gives to the mix.

    ``sizes`` has one row per source: ``source`` and ``source_size``. Sources
    in code-point order, NULL last, take the weights in turn. All sources share
    ``share`` times the corpus by weight, none more than ``most_repeats`` times
    its own size; what a capped source leaves is shared again by the others.
    That process ends where every source gets ``min(cap, level * weight)``.
    With sources ordered by cap per weight, the level is the largest of the
    levels reached by capping the first 0, 1, 2, ... of them.
    """
    everywhere = Window.rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)
    in_order = Window.orderBy(F.col("source").asc_nulls_last())
    turn = (F.row_number().over(in_order) - 1) % len(weights) + 1
    weight = F.element_at(F.array(*map(F.lit, weights)), turn.cast("int"))
    cap = F.col("source_size") * F.lit(most_repeats)
    by_cap = Window.orderBy(F.col("cap") / F.col("weight"), F.col("source").asc_nulls_last())
    before = by_cap.rowsBetween(Window.unboundedPreceding, -1)
    onward = by_cap.rowsBetween(0, Window.unboundedFollowing)
    capped = F.coalesce(F.sum("cap").over(before), F.lit(0.0))
    total = F.sum("source_size").over(everywhere) * F.lit(share)
    return (
        sizes.withColumn("weight", weight)
        .withColumn("cap", cap)
        .withColumn("reached", (total - capped) / F.sum("weight").over(onward))
        .withColumn("level", F.max("reached").over(everywhere))
        .select("source", "source_size", F.least("cap", F.col("level") * F.col("weight")).alias("target"))
    )


def _bucket(level: int) -> Column:
    """The hash's ``level``-th group of bits, the highest first."""
    shift = 64 - LEVEL_BITS * (level + 1)
    return F.shiftrightunsigned("mix_hash", shift).bitwiseAND(F.lit((1 << LEVEL_BITS) - 1))


def _prefix(levels: int) -> Column:
    """The first ``levels`` groups of bits."""
    return F.shiftrightunsigned("mix_hash", 64 - LEVEL_BITS * levels) if levels else F.lit(0).cast("long")


def hash_thresholds(sized: DataFrame, budgets: DataFrame) -> DataFrame:
    """Per source, the hash prefix below which documents add up to ``budget``.

    The last boundary bucket is taken if that comes closer to the budget than
    leaving it out.
    """
    edge = budgets.select("source", F.col("budget").alias("rest"), F.lit(0).cast("long").alias("edge"))
    whole = Window.partitionBy("s", "e")
    for level in range(LEVELS):
        limits = edge.select(F.col("source").alias("s"), F.col("edge").alias("e"), "rest")
        histogram = (
            sized.join(limits, F.col("source").eqNullSafe(F.col("s")) & (_prefix(level) == F.col("e")))
            .groupBy("s", "e", "rest", _bucket(level).alias("bucket"))
            .agg(F.sum("size").alias("words"))
        )
        reached = (
            histogram.withColumn("upto", F.sum("words").over(whole.orderBy("bucket")))
            .withColumn("last", F.max("bucket").over(whole))
            .filter((F.col("upto") >= F.col("rest")) | (F.col("bucket") == F.col("last")))
        )
        at = reached.groupBy("s").agg(F.min_by(F.struct("e", "bucket", "rest", "upto", "words"), "bucket").alias("at"))
        edge = written(
            at.select(
                F.col("s").alias("source"),
                (F.col("at.rest") - F.col("at.upto") + F.col("at.words")).alias("rest"),
                (F.shiftleft("at.e", LEVEL_BITS) + F.col("at.bucket")).alias("edge"),
                F.col("at.words").alias("words"),
            ),
            "mix-edge",
        )
    take_edge = (F.col("rest") * 2 >= F.col("words")) & (F.col("rest") > 0)
    return edge.select("source", (F.col("edge") + F.when(take_edge, 1).otherwise(0)).alias("threshold"))


def _mix_hash(doc_id: str, text: str, seed: int) -> Column:
    return F.xxhash64(F.lit(seed), F.col(doc_id), F.col(text))


def _sized(docs: DataFrame, doc_id: str, text: str, source: str, seed: int) -> DataFrame:
    columns = {
        "doc_id": F.col(doc_id), "source": F.col(source), "size": word_count(F.col(text)), "mix_hash": _mix_hash(doc_id, text, seed),
    }
    return written(docs.select(*[c.alias(name) for name, c in columns.items()]), "mix-sizes")


def mix_plan(sized: DataFrame, weights: tuple[float, ...], share: float, most_repeats: float) -> DataFrame:
    """A row per source ``s``: how often the mix holds it whole (``whole``), and
    the hash prefix (``threshold``) below which documents come once more."""
    sizes = sized.groupBy("source").agg(F.sum("size").alias("source_size"))
    rate = F.when(F.col("source_size") > 0, F.col("target") / F.col("source_size")).otherwise(F.lit(0.0))
    targets = written(
        source_targets(sizes, weights, share, most_repeats).withColumn("whole", F.floor(rate + F.lit(1e-12))), "mix-targets"
    )
    budgets = targets.select("source", (F.col("target") - F.col("whole") * F.col("source_size")).alias("budget"))
    thresholds = hash_thresholds(sized, budgets).withColumnRenamed("source", "t")
    plan = targets.join(thresholds, F.col("source").eqNullSafe(F.col("t")), "left")
    return written(plan.select(F.col("source").alias("s"), "source_size", "target", "whole", "threshold"), "mix-plan")


def _repeats() -> Column:
    return (F.col("whole") + F.when(_prefix(LEVELS) < F.col("threshold"), 1).otherwise(0)).cast("int")


def mix_sources(
    docs: DataFrame,
    doc_id: str = "doc_id",
    text: str = "text",
    source: str = "source",
    weights: tuple[float, ...] = (3.0, 1.0, 2.0),
    share: float = 1.5,
    most_repeats: float = 2.0,
    seed: int = 17,
) -> DataFrame:
    """One row per document: ``doc_id, size, source, source_size, target,
    repeats, taken``.

    ``repeats`` says how often the mix holds the document and ``taken`` is that
    times its size. A source whose target exceeds its size is repeated whole
    and then topped up. NULL texts have size 0; NULL is a source of its own;
    rows equal in id and text are taken together; an empty table gives no rows.
    """
    sized = _sized(docs, doc_id, text, source, seed)
    plan = mix_plan(sized, weights, share, most_repeats)
    return (
        sized.join(plan, F.col("source").eqNullSafe(F.col("s")))
        .withColumn("repeats", _repeats())
        .select("doc_id", "size", "source", "source_size", "target", "repeats", (F.col("size") * F.col("repeats")).alias("taken"))
    )


def mixed_rows(
    docs: DataFrame,
    doc_id: str = "doc_id",
    text: str = "text",
    source: str = "source",
    weights: tuple[float, ...] = (3.0, 1.0, 2.0),
    share: float = 1.5,
    most_repeats: float = 2.0,
    seed: int = 17,
) -> DataFrame:
    """The mix itself: the rows of ``docs``, each as often as ``mix_sources``
    says. Texts aren't shuffled: every row is judged by its source's threshold."""
    plan = mix_plan(_sized(docs, doc_id, text, source, seed), weights, share, most_repeats)
    rows = docs.select(F.struct(*[F.col(f"`{c}`") for c in docs.columns]).alias("row"), F.col(source).alias("of"), _mix_hash(doc_id, text, seed).alias("mix_hash"))
    taken = rows.join(plan, F.col("of").eqNullSafe(F.col("s"))).withColumn("repeats", _repeats()).filter("repeats > 0")
    return taken.select("row", F.explode(F.sequence(F.lit(1), "repeats"))).select("row.*")
