"""Connected components of a graph whose edges are a table."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tidemark.llm.stages import written


def connected_components(edges: DataFrame) -> DataFrame:
    """``node, root`` for every node with an edge; ``root`` is the smallest node
    of its component.

    ``edges`` has columns ``a`` and ``b``. Each round hangs larger neighbours,
    then smaller ones, on every node's smallest neighbour, until the edges form
    stars. Rounds grow with the logarithm of the number of nodes, and no node's
    neighbours are ever gathered in one row.
    """
    before = None
    edges = edges.select("a", "b").filter("a <> b")
    while True:
        both = edges.union(edges.select("b", "a"))
        edges = _hang(both, F.col("b") > F.col("a"))
        down = edges.select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b"))
        edges = written(_hang(down, F.lit(True)).distinct(), "components")
        state = edges.agg(F.count("*"), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first()
        if state == before:
            break
        before = state
    return edges.select(F.col("a").alias("node"), F.col("b").alias("root")).union(edges.select("b", "b").distinct())


def _hang(neighbours: DataFrame, which) -> DataFrame:
    """Edges from the chosen neighbours ``b`` of each ``a``, and from ``a``
    itself, to the smallest of them all."""
    least = neighbours.groupBy(F.col("a").alias("n")).agg(F.least(F.min("a"), F.min("b")).alias("least"))
    moved = neighbours.filter(which).join(least, F.col("a") == F.col("n")).select(F.col("b").alias("a"), F.col("least").alias("b"))
    return moved.union(least.select("n", "least")).filter("a <> b")
