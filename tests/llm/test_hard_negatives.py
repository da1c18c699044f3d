"""Hard negatives against brute force, and the bounds that spare comparisons."""

import numpy as np
import pytest
from pyspark.sql import functions as F

from confsearch.llm import hard_negatives


def expected(rows, positives=5, negatives=5):
    rows = {i: (label, np.floor(256 * np.array(v, float)).astype(np.int64)) for i, v, label in rows
            if None not in (i, label, v) and None not in v and np.isfinite(v).all() and max(map(abs, v), default=0) < 1e7}
    width = max(len(v) for _, v in rows.values())
    rows = {i: (label, np.pad(v, (0, width - len(v)))) for i, (label, v) in rows.items()}
    found = set()
    for anchor in (i for i in rows if i % 10 == 0):
        order = sorted((-int(rows[anchor][1] @ v), i) for i, (_, v) in rows.items() if i != anchor)
        for score, positive in [(-s, i) for s, i in order if rows[i][0] == rows[anchor][0]][:positives]:
            below = [(-s, i) for s, i in order if rows[i][0] != rows[anchor][0] and 80 * score <= -100 * s <= 100 * score]
            found |= {(anchor, positive, rank, i, score, s) for rank, (s, i) in enumerate(below[:negatives], 1)}
    return found


@pytest.mark.parametrize("spread", [0.05, 3.0])
def test_hard_negatives(spark, monkeypatch, spread):
    draw = np.random.default_rng(5)
    centres = draw.normal(size=(8, 12))
    rows = [(i, (centres[i % 8] + spread * draw.normal(size=12)).round(1).tolist(), int(draw.integers(3))) for i in range(600)]
    rows += [(i, rows[3][1], i % 2) for i in range(600, 660)]  # ties
    rows += [(700, None, 1), (710, [0.0] * 12, 1), (720, [float("nan")] * 12, 1), (730, [1.0, None], 1), (740, [2.0] * 12, None), (None, [1.0] * 12, 1),
             (750, [float("inf")] * 12, 1), (760, [1.0, 2.0], 0), (770, [], 1), (780, [1e30] * 12, 1), (790, [3e4] * 12, 2), (791, [-1e6] * 12, 1)]
    df = spark.createDataFrame([(*row, 1) for row in rows], "vec_id long, embedding array<double>, label int, norm int")
    find = lambda df: hard_negatives.hard_negatives(df, F.col("vec_id") % 10 == 0)
    want = expected(rows)
    for size in (hard_negatives.ROWS, 100):
        monkeypatch.setattr(hard_negatives, "ROWS", size)
        monkeypatch.setattr(hard_negatives, "SEARCHES", size)
        found = [tuple(r) for r in find(df.union(df.where("vec_id < 50"))).collect()]
        assert len(found) == len(set(found)) and set(found) == want
    assert find(df.limit(0)).isEmpty()


def test_bounds_hold_and_spare():
    draw = np.random.default_rng(6)
    x, window = draw.normal(size=(200, 6)) * 100, draw.normal(size=6) * 100 + draw.normal(size=(50, 6))
    references = draw.normal(size=(16, 6))
    norms = lambda v: np.sqrt((v ** 2).sum(1))
    angles = lambda v: np.arccos(v @ references.T / norms(v)[:, None] / norms(references))
    low, high = hard_negatives.score_bounds(angles(x), norms(x), angles(window).min(0), angles(window).max(0), norms(window).min(), norms(window).max())
    scores = x @ window.T
    assert (low <= scores.min(1)).all() and (scores.max(1) <= high).all()
    assert (high - low).mean() < 0.8 * 2 * norms(x).mean() * norms(window).mean()
