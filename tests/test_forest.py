"""The forest surrogate against Spark ML's own predictions and a search in plain Python."""

from collections import defaultdict
from statistics import NormalDist

import numpy as np
import pytest
from pyspark.sql import functions as F

from confsearch.jobs import forest as jobs
from confsearch.operators.candidates import sobol_points
from confsearch.operators.history import study_history
from confsearch.operators.space import space_arrays, unconditional
from confsearch.sources.tables import Tables


def test_saved_trees_predict_like_the_fitted_model(spark, tiny):
    out = jobs.forest_model_save_load(spark, tiny).toPandas()
    assert len(out) and out.identical.all() and (out.candidates > 0).all()


def _predict(nodes, x):
    node = nodes[0]
    while node.left_child >= 0:
        value = x[node.split_dim]
        left = value in node.left_categories if node.left_categories else value <= node.threshold
        node = nodes[node.left_child if left else node.right_child]
    return node.prediction


def _gain(trees, x, best):
    found = [_predict(nodes, x) for nodes in trees.values()]
    mean = sum(found) / len(found)
    sd = (sum((p - mean) ** 2 for p in found) / len(found)) ** 0.5
    z = (best - mean) / (sd + 1e-6)
    return round(sd * (z * NormalDist().cdf(z) + NormalDist().pdf(z)), 12)


def _neighbours(x, dims, draws, step):
    for j, d in enumerate(dims):
        if d["kind"] == "continuous":
            values = [v for v in (x[j] + 0.2 * z for z in draws[step, j]) if 0 <= v <= 1][:4]
        elif d["kind"] == "integer":
            values = [v for v in (x[j] - 1 / (d["n"] - 1), x[j] + 1 / (d["n"] - 1)) if 0 <= v <= 1]
        else:
            values = [v for v in range(d["n"]) if v != x[j]]
        yield from (x[:j] + [float(v)] + x[j + 1:] for v in sorted(values))


def test_climbs_match_a_search_in_plain_python(spark, tiny):
    t = Tables(spark, tiny)
    spaces = space_arrays(unconditional(t.open_dims))
    dims = {r["study_id"]: r["dims"] for r in spaces.collect()}
    trees = defaultdict(lambda: defaultdict(dict))
    for r in t.forest_nodes.collect():
        trees[r.study_id][r.tree_id][r.node_id] = r
    draws = defaultdict(list)
    for r in t.neighbour_draws.orderBy("draw").collect():
        draws[r.step, r.dim].append(r.z)
    history = study_history(t.open_trials, t.open_dims).where("fraction = 1")
    best = {r[0]: r[1] for r in history.groupBy("study_id").agg(F.min("loss")).collect()}
    got = defaultdict(list)
    for r in jobs.forest_local_search_exact(spark, tiny, n=64).orderBy("study_id", "start_rank").collect():
        got[r.study_id].append((r.point_no, r.moves, r.x, r.ei))
    assert got.keys() == trees.keys() & best.keys() and got
    starts = defaultdict(list)
    for r in sobol_points(spaces, 64).collect():
        x = [float(v >= 0.5) if d["kind"] == "binary" else v for v, d in zip(r.u, dims[r.study_id])]
        starts[r.study_id].append((r.point_no, x))
    for study, found in got.items():
        gain = lambda x: _gain(trees[study], x, best[study])
        ranked = sorted((-gain(x), number, x) for number, x in starts[study])[:10]
        assert len(found) == len(ranked)
        for (ei, number, x), (point_no, moves, end, end_ei) in zip(ranked, found):
            ei, taken = -ei, 0
            for step in range(1, 51):
                near = [(gain(v), v) for v in _neighbours(x, dims[study], draws, step)]
                top = max(near, key=lambda pair: pair[0])
                if top[0] <= ei:
                    break
                (ei, x), taken = top, taken + 1
            assert (point_no, moves) == (number, taken) and end == pytest.approx(x) and end_ei == pytest.approx(ei, abs=2e-12)
