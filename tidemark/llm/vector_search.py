"""Exact search for the highest inner products with an impact-ordered index.

The index of a block of vectors holds their components in segments by quantised
impact (magnitude), the highest first. Segments are added to the scores of all
queries in that order. What the remaining segments can still add to a score is
bounded by the length of the query times that of the vector's remaining part.
Reading stops when these bounds prove that only a few vectors can be among the
best; those are scored exactly.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

LEVELS = 5


def impact_segments(vectors: np.ndarray) -> tuple[list[np.ndarray], np.ndarray]:
    """Parts of the vectors by falling impact, which add up to them, and the
    length of what remains of each vector after each part."""
    size = np.abs(vectors)
    edges = size.max(initial=0) * 0.5 ** np.arange(1, LEVELS)
    level = sum((size < edge).astype(np.int8) for edge in edges)
    parts = [np.where(level == k, vectors, 0) for k in range(LEVELS)]
    rest = [np.sqrt((np.where(level > k, vectors, 0).astype(float) ** 2).sum(axis=1)) for k in range(LEVELS)]
    return parts, np.array(rest)


def exact_type(vectors: np.ndarray, queries: np.ndarray) -> type:
    """A number type in which every inner product of integers is exact."""
    most = float(np.abs(vectors).max(initial=0)) * float(np.abs(queries).max(initial=0)) * max(1, vectors.shape[1])
    return np.float32 if most < 2**24 else np.float64 if most < 2**53 else object


def top_products(
    ids: np.ndarray, vectors: np.ndarray, query_ids: np.ndarray, queries: np.ndarray, k: int
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Query id, vector id and score of each query's ``k`` best in one block;
    ties go to smaller ids, and a query's own id is left out."""
    kind = exact_type(vectors, queries)
    own = query_ids[:, None] == ids[None, :]
    scores = np.zeros((len(queries), len(ids)), kind)
    possible = ~own
    if kind is object:
        scores = queries.astype(object) @ vectors.T.astype(object)
    else:
        parts, rest = impact_segments(vectors)
        length = np.sqrt((queries.astype(float) ** 2).sum(axis=1)).astype(np.float32) * np.float32(1.0001)
        for part, remains in zip(parts, rest.astype(np.float32)):
            scores += queries.astype(kind) @ part.T.astype(kind)
            if len(ids) <= k + 1:
                continue
            slack = length[:, None] * remains[None, :] + 1  # for rounding
            least = np.where(own, -np.inf, scores - slack)
            cut = np.partition(least, len(ids) - k, axis=1)[:, len(ids) - k]
            possible = (scores + slack >= cut[:, None]) & ~own
            if possible.sum() <= 8 * k * len(queries):
                break
    q, v = np.nonzero(possible)
    if kind is object:
        exact = scores[q, v]
    else:
        exact = np.einsum("ij,ij->i", queries[q], vectors[v]) if len(q) <= 1 << 20 else (queries.astype(kind) @ vectors.T.astype(kind))[q, v]
    order = np.lexsort([ids[v], -exact.astype(np.int64), q])
    q, v, exact = q[order], v[order], exact[order]
    rank = np.arange(len(q)) - np.searchsorted(q, q)
    best = rank < k
    return query_ids[q[best]], ids[v[best]], exact[best].astype(np.int64)


def _matrix(table: pa.Table) -> tuple[np.ndarray, np.ndarray]:
    """Ids and integer vectors: each component times 256, rounded down."""
    ids = table.column("vec_id").to_numpy()
    values = np.concatenate([np.empty(0), *(chunk.flatten().to_numpy(zero_copy_only=False) for chunk in table.column("vector").chunks)])
    return ids, np.floor(256 * values.astype(float)).astype(np.int64).reshape(len(ids), -1)


def top_matches(
    vectors: DataFrame,
    is_query: Column,
    k: int = 5,
    vec_id: str = "vec_id",
    embedding: str = "embedding",
    block_vectors: int = 8192,
    block_queries: int = 1024,
) -> DataFrame:
    """The ``k`` highest integer inner products of each query with other rows:
    ``query_id, rank, vec_id, score``; ties go to smaller ids.

    ``is_query`` is a condition on the rows. Vectors that are NULL, or hold a
    NULL or a value that isn't finite, take no part; vectors are compared with
    those of the same length; rows with the query's own id are left out.
    Vectors and queries are dealt out in blocks, and each pair of blocks is a
    task's unit of work, so memory is bounded. An empty table gives no rows.
    """

    def search(own: pa.Table, queries: pa.Table) -> pa.Table:
        found = ((), (), ())
        if own.num_rows and queries.num_rows:
            found = top_products(*_matrix(own), *_matrix(queries), k)
        return pa.table([pa.array(c, pa.int64()) for c in found], ["query_id", "vec_id", "score"])

    usable = vectors.select(
        F.col(vec_id).cast("long").alias("vec_id"),
        F.transform(embedding, lambda x: x.cast("double")).alias("vector"),
        is_query.alias("is_query"),
    ).filter(
        F.col("vec_id").isNotNull()
        & F.col("vector").isNotNull()
        & F.forall("vector", lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    )
    n, n_queries = usable.agg(F.count("*"), F.count_if("is_query")).first()
    blocks, query_blocks = n // block_vectors + 1, n_queries // block_queries + 1

    def block(count: int) -> Column:
        return F.pmod(F.xxhash64("vec_id"), F.lit(count)).cast("int")

    def every(count: int) -> Column:
        return F.explode(F.sequence(F.lit(0), F.lit(count - 1)))

    size = F.size("vector").alias("size")
    candidates = usable.select("vec_id", "vector", size, block(blocks).alias("i"), every(query_blocks).alias("j"))
    queries = usable.filter("is_query").select("vec_id", "vector", size, block(query_blocks).alias("j"), every(blocks).alias("i"))
    keys = ("size", "i", "j")
    found = candidates.groupBy(*keys).cogroup(queries.groupBy(*keys)).applyInArrow(search, "query_id long, vec_id long, score long")
    rank = F.row_number().over(Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id"))
    return found.withColumn("rank", rank).filter(F.col("rank") <= k).select("query_id", "rank", "vec_id", "score")
