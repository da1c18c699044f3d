"""Table operators checked against brute force on small frames built here."""

import math

import numpy as np
import pandas as pd
from pyspark.sql import Window
from pyspark.sql import functions as F

from confsearch.functions import transforms
from confsearch.operators import bins, points, rules
from confsearch.operators.ordering import explode_range, number_rows, running_min, running_sums, top_k_per_group
from confsearch.sources import libsvm
from confsearch.sources.examples import split_examples


def test_number_rows_and_running_aggregates_match_windows(spark):
    rng = np.random.default_rng(1)
    # one hot group holding most rows, as in a skewed trial log
    g = np.where(rng.uniform(size=5000) < 0.7, 0, rng.integers(1, 30, size=5000))
    pdf = pd.DataFrame({"g": g, "k": rng.permutation(5000), "v": rng.normal(size=5000)})
    df = spark.createDataFrame(pdf).repartition(6)
    got = number_rows(df, ["g"], [F.col("k")]).toPandas().sort_values(["g", "k"])
    want = pdf.sort_values(["g", "k"]).groupby("g").cumcount() + 1
    assert (got["position"].to_numpy() == want.to_numpy()).all()
    sums = running_sums(df, ["g"], [F.col("k")], {"c": F.col("v")}).toPandas().sort_values(["g", "k"])
    assert np.allclose(sums["c"].to_numpy(), pdf.sort_values(["g", "k"]).groupby("g")["v"].cumsum().to_numpy())
    pos = number_rows(df, ["g"], [F.col("k")])
    rm = running_min(pos, ["g"], "position", "v", "m", block=64, previous="p").toPandas().sort_values(["g", "k"])
    assert np.allclose(rm["m"].to_numpy(), pdf.sort_values(["g", "k"]).groupby("g")["v"].cummin().to_numpy())
    top = top_k_per_group(df, ["g"], [F.col("v").desc(), F.col("k")], 3, salts=4).toPandas()
    want_top = pdf.sort_values(["g", "v", "k"], ascending=[True, False, True]).groupby("g").head(3)
    assert sorted(top["k"]) == sorted(want_top["k"])


def test_running_sums_carry_across_batches_and_null_groups(spark):
    rng = np.random.default_rng(2)
    g = rng.choice(["a", "b", None], size=3000, p=[0.6, 0.3, 0.1])
    pdf = pd.DataFrame({"g": g, "k": rng.permutation(3000), "v": rng.integers(0, 9, size=3000)})
    df = spark.createDataFrame(pdf, "g string, k long, v long").repartition(3)
    old = spark.conf.get("spark.sql.execution.arrow.maxRecordsPerBatch")
    spark.conf.set("spark.sql.execution.arrow.maxRecordsPerBatch", "64")
    try:
        got = running_sums(df, ["g"], [F.col("k")], {"c": F.col("v"), "i": F.lit(1)}).toPandas()
    finally:
        spark.conf.set("spark.sql.execution.arrow.maxRecordsPerBatch", old)
    want = pdf.assign(g=pdf.g.fillna("~")).sort_values(["g", "k"])
    want["c"] = want.groupby("g")["v"].cumsum()
    want["i"] = want.groupby("g").cumcount() + 1
    got = got.assign(g=got.g.fillna("~")).sort_values(["g", "k"])
    assert (got["c"].to_numpy() == want["c"].to_numpy()).all()
    assert (got["i"].to_numpy() == want["i"].to_numpy()).all()


def test_libsvm_parsing_rules(spark):
    # made-up lines covering the accepted and rejected spellings
    lines = [("f", 1, "+1 1:0.5 3:-2e-1\r"), ("f", 2, "0\t2:7   # trailing note"), ("f", 3, "   "),
             ("f", 4, "# only a comment"), ("f", 5, "-1 3:1 2:1"), ("f", 6, "2 1:1"), ("f", 7, "1 41:1"),
             ("f", 8, "1 7:abc"), ("f", 9, "1.0 9: "), ("f", 10, "1 :3.1"), ("f", 11, "1 4:٣"),
             ("f", 12, "1 5:1e400"), ("f", 13, "-1"), ("f", 1, "+1 1:0.5 3:-2e-1\r"), ("f", 14, "1 007:2")]
    df = spark.createDataFrame(lines, "file_name string, line_no bigint, line string")
    good = {r["line_no"]: r for r in libsvm.load_libsvm_lines(df).collect()}
    assert sorted(good) == [1, 2, 13, 14]
    assert good[1]["label"] == 1.0 and good[1]["idx"] == [1, 3] and good[1]["val"] == [0.5, -0.2]
    assert good[2]["label"] == 0.0 and good[2]["idx"] == [2]
    assert good[13]["idx"] == [] and good[14]["idx"] == [7]
    bad = {r["line_no"]: r["reason"] for r in libsvm.bad_lines(df).collect()}
    assert set(bad) == {5, 6, 7, 8, 9, 10, 11, 12}
    assert bad[6] == "bad_label" and bad[5] == "not_ascending" and bad[7] == "index_out_of_range"


def test_clean_examples_keeps_latest_valid_row(spark):
    ts = pd.Timestamp("2026-01-05 00:00:00").to_pydatetime()
    rows = [(1, "a", 1.0, 2.0, [3, 1], [0.3, 0.1], None, ts), (1, "a", 0.0, 2.0, [2], [5.0], 2.0, ts + pd.Timedelta(1, "h").to_pytimedelta()),
            (2, None, None, 1.0, [1], [1.0], 1.0, ts), (3, "b", 1.0, None, [4, 4], [1.0, 2.0], 1.0, ts),
            (4, "b", 0.0, None, [5], [float("nan")], 1.0, ts), (5, "b", 1.0, None, [3, 1], [0.3, 0.1], None, ts)]
    df = spark.createDataFrame(rows, "row_id bigint, segment string, label double, target double, idx array<int>, "
                                     "val array<double>, weight double, loaded_at timestamp")
    clean, quarantine = split_examples(df)
    got = {r["row_id"]: r for r in clean.collect()}
    assert sorted(got) == [1, 5]
    assert got[1]["idx"] == [2] and got[1]["weight"] == 2.0
    assert got[5]["idx"] == [1, 3] and got[5]["val"] == [0.1, 0.3] and got[5]["weight"] == 1.0
    reasons = {r["row_id"]: r["reason"] for r in quarantine.collect()}
    assert reasons == {2: "null_label", 3: "repeated_index", 4: "non_finite_value"}


def _thresholds_by_definition(values, counts, cuts):
    """Cut j lies below the first value whose middle rank exceeds j shares of the rows, and above
    the cut before it."""
    below = [sum(counts[:i]) for i in range(len(values) + 1)]
    first = [min((i for i in range(1, len(values)) if below[i] + below[i + 1] > 2 * j * below[-1] / (cuts + 1)), default=len(values))
             for j in range(1, cuts + 1)]
    if len(values) <= cuts + 1:
        first = list(range(1, len(values)))
    places = [max(f + j - k for k, f in enumerate(first[:j + 1])) for j in range(len(first))]
    return [(values[i - 1] + values[i]) / 2 for i in places if 0 < i < len(values)]


def test_thresholds_match_their_definition(spark):
    rng = np.random.default_rng(5)
    frames = []
    for fid, vals in [(1, rng.integers(0, 5, 300)), (2, np.round(rng.exponential(size=2000), 2)),
                      (3, rng.integers(0, 40, 500)), (4, np.concatenate([np.zeros(900), rng.normal(size=100)]))]:
        v, c = np.unique(vals, return_counts=True)
        frames.append(pd.DataFrame({"feature_id": fid, "value": v.astype(float), "cnt": c}))
    pdf = pd.concat(frames)
    got = bins.thresholds_from_counts(spark.createDataFrame(pdf), max_bins=16).toPandas()
    for fid, grp in pdf.groupby("feature_id"):
        want = _thresholds_by_definition(list(grp["value"]), list(grp["cnt"]), 15)
        mine = got[got.feature_id == fid].sort_values("cut_no")["threshold"].tolist()
        assert np.allclose(mine, want), fid


def test_values_are_counted_after_one_shuffle(spark):
    rows = [(r, [1, 2], [float(r), -0.0]) for r in range(6)] + [(6, [1], [0.0]), (7, [], [])]
    clean = spark.createDataFrame(rows, "row_id long, idx array<int>, val array<double>")
    catalog = spark.createDataFrame([(1, "continuous"), (2, "integer"), (3, "continuous"), (4, "categorical")], "feature_id int, kind string")
    counted = bins.value_counts(clean, catalog, ("continuous", "integer"))
    want = {(1, 0.0): 3, **{(1, float(r)): 1 for r in range(1, 6)}, (2, 0.0): 8, (3, 0.0): 8}
    assert {(r.feature_id, r.value): r.cnt for r in counted.collect()} == want
    plan = counted._jdf.queryExecution().sparkPlan().toString()
    assert sum("Aggregate" in line and "value" in line.split("functions")[0] for line in plan.splitlines()) == 2  # before and after the shuffle


def test_bins_count_the_thresholds_below_a_value(spark):
    kinds = [(1, "continuous", None), (2, "integer", None), (3, "continuous", None), (4, "categorical", 5)]
    table = [[-1.0, 0.0, 0.5, 2.0], [1.5], [], []]
    values = [-2.0, -1.0, 0.0, 0.25, 2.0, 3.0]
    clean = spark.createDataFrame([(v, [1, 2, 3, 4], [v, v, v, 3.0]) for v in values] + [(9.0, [2], [7.0])], "v double, idx array<int>, val array<double>")
    got = [r.bins for r in clean.select("v", bins.bin_column(clean, kinds, table).alias("bins")).orderBy("v").collect()]
    assert got == [[*(sum(t < v for t in row) for row in table[:3]), 3] for v in values] + [[1, 1, 0, 0]]  # absent values are 0


def test_ranges_of_many_rows_are_dealt_to_many_tasks(spark):
    made = explode_range(spark.range(200), F.lit(5), "k").withColumn("task", F.spark_partition_id())
    found = made.collect()
    assert sorted((r.id, r.k) for r in found) == [(i, k) for i in range(200) for k in range(5)]
    assert len({r.task for r in found}) > 8


def test_ridge_by_rung_matches_numpy(spark):
    rng = np.random.default_rng(2)
    n, width = 3000, 4
    x = rng.normal(size=(n, width))
    y = x @ np.array([1.0, -2.0, 0.5, 0.0]) + 3.0 + rng.normal(scale=0.3, size=n)
    w = rng.uniform(0.5, 2.0, size=n)
    pdf = pd.DataFrame({"row_id": np.arange(n), "target": y, "weight": w, "features": list(x)})
    got = rules.ridge_losses_by_rung(spark.createDataFrame(pdf), width=width, fractions=[0.25, 1.0],
                                     penalties=[0.01, 10.0]).toPandas()
    valid = pdf.row_id % 5 == 0
    bucket = (pdf.row_id // 5) % 64
    for r in got.itertuples():
        tr = (~valid) & (bucket < 64 * r.fraction)
        z = np.hstack([np.ones((tr.sum(), 1)), x[tr]])
        pen = np.eye(width + 1) * r._2
        pen[0, 0] = 0
        theta = np.linalg.solve(z.T @ (z * w[tr, None]) + pen, z.T @ (w[tr] * y[tr]))
        zv = np.hstack([np.ones((valid.sum(), 1)), x[valid]])
        rmse = math.sqrt(np.sum(w[valid] * (y[valid] - zv @ theta) ** 2) / w[valid].sum())
        assert abs(r.rmse - rmse) < 1e-9 and r.n_train == tr.sum()


def test_threshold_rules_match_brute_force(spark):
    rng = np.random.default_rng(3)
    rows = []
    for i in range(400):
        idx = sorted(rng.choice([1, 2, 3], size=rng.integers(0, 4), replace=False).tolist())
        val = [float(rng.integers(-1, 6)) for _ in idx]
        rows.append((i, "s" if i % 3 else None, float(rng.integers(0, 2)), idx, val, float(rng.uniform(0.5, 2))))
    clean = spark.createDataFrame(rows, "row_id bigint, segment string, label double, idx array<int>, "
                                        "val array<double>, weight double")
    cat = spark.createDataFrame([(1, "integer", None, 0.0, 4.0), (2, "categorical", 3, 0.0, 2.0),
                                 (3, "continuous", None, None, None)],
                                "feature_id int, kind string, arity int, lo double, hi double")
    got = rules.threshold_rule_losses(clean, cat).toPandas()
    for r in got.itertuples():
        err = tot = 0.0
        for _, _, label, idx, val, wt in rows:
            v = dict(zip(idx, val)).get(r.feature_id, 0.0)
            pred = 1.0 if v >= r.threshold else 0.0
            tot += wt
            err += wt if pred != label else 0.0
        assert abs(r.loss - err / tot) < 1e-12
    assert len(got) == 5 + 3


def test_feedback_projection_resolves_condition_chains(spark):
    dims = [(0, "a", "continuous", None, None, None, None, None, None, None),
            (1, "b", "categorical", None, None, None, 3, ["x", "y", "z"], 0, 0.5),
            (2, "c", "integer", "linear", 1.0, 5.0, 5, None, 1, 0.5)]
    spec = "dim int, name string, kind string, scale string, lo double, hi double, n int, vals array<string>, " \
           "cond_dim int, cond_min double"
    d = spark.createDataFrame(dims, spec)
    space = d.agg(F.array_sort(F.collect_list(F.struct(*d.columns))).alias("dims"))
    pts = spark.createDataFrame([([0.9, 0.95, 0.3],), ([0.2, 0.95, 0.3],), ([0.9, 0.1, 0.3],)], "u array<double>")
    got = [r["x"] for r in pts.crossJoin(space).select(points.surrogate_coordinates(F.col("u"), F.col("dims")).alias("x")).collect()]
    # the third point switches dim 1 on but its value (0.1) keeps dim 2 off
    assert got == [[0.9, 2.0, 0.3], [0.2, 0.5, 0.5], [0.9, 0.0, 0.5]]


HISTORY = "study_id bigint, position bigint, x array<double>, loss double"
SAMPLES = "study_id bigint, chain_id int, sample_id int, mean double, amp2 double, noise double, ls array<double>"


def test_both_category_decoders_agree_on_borders(spark):
    rows = [(k / n, n) for n in range(2, 12) for k in range(n + 1)]
    df = spark.createDataFrame(rows, "x double, n int")
    both = df.select(transforms.category_index(F.col("x"), F.col("n")).alias("a"),
                     transforms.argmax_position(points.relaxed_one_hot(F.col("x"), F.col("n"))).alias("b"))
    assert both.where("a <> b").count() == 0
