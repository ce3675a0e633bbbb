import math
import random

import numpy as np
from pyspark.sql import functions as F

from tidemark.llm import vector_search


def by_definition(rows, k=5):
    usable = {i: [math.floor(256 * x) for x in v] for i, v in rows if v is not None and all(x is not None and math.isfinite(x) for x in v)}
    result = []
    for q in (i for i in usable if i % 10 == 0):
        scores = [(-sum(map(lambda a, b: a * b, usable[q], v)), i) for i, v in usable.items() if i != q and len(v) == len(usable[q])]
        result += [(q, rank + 1, i, -s) for rank, (s, i) in enumerate(sorted(scores)[:k])]
    return sorted(result)


def test_matches_equal_all_products(spark):
    rng = random.Random(8)
    rows = [(i, [rng.gauss(0, 0.2) for _ in range(16)]) for i in range(900)]
    rows += [(900 + i, rows[i][1]) for i in range(60)]
    rows += [(1000, None), (1010, [math.nan] * 16), (1020, [math.inf] + [0.0] * 15), (1030, [None] + [0.0] * 15)]
    rows += [(1040, [0.5, 0.25]), (1041, [1.0, -1.0]), (1050, [0.0] * 16), (1060, [3e5] * 16)]
    frame = spark.createDataFrame(rows, "vec_id long, embedding array<double>")
    for blocks in ((8192, 1024), (200, 30)):
        found = vector_search.top_matches(frame, F.col("vec_id") % 10 == 0, block_vectors=blocks[0], block_queries=blocks[1])
        assert sorted(map(tuple, found.collect())) == by_definition(rows)
    assert vector_search.top_matches(frame.limit(0), F.col("vec_id") % 10 == 0).count() == 0


def test_segments_add_up_to_the_vectors():
    vectors = np.random.default_rng(2).integers(-90, 90, (50, 8))
    parts, rest = vector_search.impact_segments(vectors)
    assert (sum(parts) == vectors).all() and not rest[-1].any()
    assert np.abs(parts[0][parts[0] != 0]).min() > np.abs(parts[1]).max()
