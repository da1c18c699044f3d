"""Column functions: normal distribution, keyed draws, acquisition values."""

import math

import numpy as np
from pyspark.sql import functions as F

from confsearch.functions import rng
from confsearch.functions.acquisition import expected_improvement
from confsearch.functions.normal import norm_cdf, norm_pdf, norm_ppf


def test_normal_cdf_and_quantile(spark):
    xs = [-40.0, -9.0, -7.5, -3.2, -1.0, -0.1, 0.0, 0.3, 1.7, 5.0, 8.0, 38.0]
    df = spark.createDataFrame([(x,) for x in xs], "x double")
    rows = df.select("x", norm_cdf(F.col("x")).alias("c"), norm_pdf(F.col("x")).alias("d")).collect()
    for r in rows:
        want = 0.5 * math.erfc(-r["x"] / math.sqrt(2))
        assert abs(r["c"] - want) <= 1e-14 + 1e-12 * want
        assert abs(r["d"] - math.exp(-r["x"] ** 2 / 2) / math.sqrt(2 * math.pi)) < 1e-15
    ps = [1e-12, 1e-5, 0.01, 0.02425, 0.3, 0.5, 0.77, 0.99, 1 - 1e-9]
    qs = spark.createDataFrame([(p,) for p in ps], "p double").select("p", norm_ppf(F.col("p")).alias("q")).collect()
    for r in qs:
        assert abs(0.5 * math.erfc(-r["q"] / math.sqrt(2)) - r["p"]) < 1e-12 * max(1.0, 1 / r["p"]) * r["p"] + 1e-15


def test_keyed_draws_are_reproducible_and_uniform(spark):
    df = spark.range(200_000)
    u = df.select(rng.uniform(F.col("id"), F.lit(7)).alias("u"))
    a = u.agg(F.avg("u"), F.min("u"), F.max("u")).first()
    assert abs(a[0] - 0.5) < 0.005 and a[1] >= 0.0 and a[2] < 1.0
    again = df.repartition(7).select("id", rng.uniform(F.col("id"), F.lit(7)).alias("u"))
    joined = df.select("id", rng.uniform(F.col("id"), F.lit(7)).alias("v")).join(again, "id")
    assert joined.where(F.col("u") != F.col("v")).count() == 0


def test_poisson_and_truncated_normal_laws(spark):
    df = spark.range(200_000)
    p = df.select(rng.poisson(1.0, F.col("id"), F.lit(3)).alias("k")).agg(
        F.avg("k"), F.avg((F.col("k") == 0).cast("double"))).first()
    assert abs(p[0] - 1.0) < 0.01 and abs(p[1] - math.exp(-1)) < 0.01
    t = df.select(rng.truncated_normal(F.lit(0.9), 0.2, 0.0, 1.0, F.col("id")).alias("x"))
    stats = t.agg(F.min("x"), F.max("x"), F.avg("x")).first()
    assert stats[0] >= 0.0 and stats[1] <= 1.0
    # mean of N(0.9, 0.2) truncated to [0, 1]
    a, b = (0.0 - 0.9) / 0.2, (1.0 - 0.9) / 0.2
    phi = lambda z: math.exp(-z * z / 2) / math.sqrt(2 * math.pi)
    cdf = lambda z: 0.5 * math.erfc(-z / math.sqrt(2))
    want = 0.9 + 0.2 * (phi(a) - phi(b)) / (cdf(b) - cdf(a))
    assert abs(stats[2] - want) < 0.002


def test_expected_improvement_matches_formula(spark):
    rows = [(0.3, 0.04, 0.25), (0.2, 0.0, 0.25), (0.5, 1e-9, 0.1), (0.1, 0.5, 0.9)]
    df = spark.createDataFrame(rows, "mu double, var double, best double")
    got = df.select(expected_improvement(F.col("mu"), F.col("var"), F.col("best")).alias("ei")).collect()
    for (mu, var, best), r in zip(rows, got):
        sd = math.sqrt(var)
        z = (best - mu) / (sd + 1e-6)
        want = sd * (z * 0.5 * math.erfc(-z / math.sqrt(2)) + math.exp(-z * z / 2) / math.sqrt(2 * math.pi))
        assert abs(r["ei"] - want) < 1e-12 and r["ei"] >= 0.0
    assert np.isfinite([r["ei"] for r in got]).all()
