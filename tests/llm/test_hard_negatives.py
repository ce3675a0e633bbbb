import numpy as np
import pytest
from pyspark.sql import functions as F

from tidemark.llm.hard_negatives import hilbert_keys, mine_hard_negatives, score_bounds


@pytest.mark.parametrize(("dimensions", "bits"), [(2, 4), (3, 3), (5, 2)])
def test_curve_visits_neighbours_in_turn(dimensions, bits):
    cells = np.stack(np.meshgrid(*[np.arange(1 << bits)] * dimensions), -1).reshape(-1, dimensions)
    keys = hilbert_keys(cells, bits)
    assert sorted(keys) == list(range(len(cells)))
    assert set(np.abs(np.diff(cells[np.argsort(keys)], axis=0)).sum(axis=1)) == {1}


def test_bounds_hold_every_score():
    draw = np.random.default_rng(1)
    anchors, block = draw.normal(size=(20, 6)), draw.normal(size=(50, 6))
    low, high = score_bounds(anchors, block.min(axis=0)[None], block.max(axis=0)[None])
    scores = anchors @ block.T
    assert (low[:, 0] <= scores.min(axis=1) + 1e-9).all() and (high[:, 0] >= scores.max(axis=1) - 1e-9).all()


def brute_force(rows, k=5, percent=80):
    rows = [(i, [int(np.floor(256 * x)) for x in v], label) for i, v, label in rows if None not in (i, v, label) and all(x is not None and np.isfinite(x) for x in v)]
    found = []
    for anchor, vector, own in rows:
        if anchor % 10:
            continue
        near = sorted((-sum(map(int.__mul__, vector, v)), i, label) for i, v, label in rows if i != anchor and len(v) == len(vector))
        for score, positive, _ in [r for r in near if r[2] == own][:k]:
            fit = [r for r in near if r[2] != own and percent * -score <= 100 * -r[0] <= 100 * -score][:k]
            found += [(anchor, positive, rank, i, -score, -s) for rank, (s, i, _) in enumerate(fit, 1)]
    return sorted(found)


def test_negatives_equal_brute_force(spark):
    draw = np.random.default_rng(2)
    centres = draw.normal(size=(6, 4))
    vectors = [(centres[i % 6] + 0.3 * draw.normal(size=4)).round(2).tolist() for i in range(400)]
    rows = [(i, v, int(draw.integers(3))) for i, v in enumerate(vectors)]
    rows += [(1000 + i, vectors[0], i % 3) for i in range(40)]  # ties
    rows += [(2000, None, 1), (2010, [1.0, None, 0.0, 0.0], 1), (2020, [float("nan")] * 4, 1), (2030, vectors[1], None), (None, vectors[1], 1)]
    rows += [(2040, [0.5, 0.5], 1), (2050, [0.5, 0.6], 1), (2060, [0.5, 0.5], 2)]
    table = spark.createDataFrame([(*r, "x") for r in rows], "vec_id long, embedding array<double>, label int, size string")
    found = mine_hard_negatives(table, F.col("vec_id") % 10 == 0, block_vectors=16, group_anchors=8)
    assert sorted(map(tuple, found.collect())) == brute_force(rows)
    assert mine_hard_negatives(table.limit(0), F.col("vec_id") % 10 == 0).count() == 0


def test_components_too_large_for_exact_scores_are_refused(spark):
    table = spark.createDataFrame([(0, [1e9], 1)], "vec_id long, embedding array<double>, label int")
    with pytest.raises(ValueError, match="too large"):
        mine_hard_negatives(table, F.lit(True))
