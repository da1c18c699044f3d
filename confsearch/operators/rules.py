"""One-feature threshold rules evaluated in bulk, and ridge regressions by sufficient
statistics -- many configurations scored in one pass over the labelled rows."""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T


def threshold_rule_losses(clean: DataFrame, feature_catalog: DataFrame, by: list[str] | None = None) -> DataFrame:
    """Weighted error of every rule "predict 1 when feature f >= t" for integer and categorical
    features and whole t in the catalog range [lo, hi] (absent values read as 0).

    Rows are reduced to per-(group, feature, floor(value)) label weights -- values clamped to
    [lo-1, hi], which every rule treats alike -- so rules cost prefix sums over at most
    hi-lo+2 buckets, whatever the row count.
    """
    by = by or []
    cat = (feature_catalog.where(F.col("kind").isin("integer", "categorical"))
           .select("feature_id", F.col("lo").cast("bigint").alias("lo"), F.col("hi").cast("bigint").alias("hi")))
    pos = F.when(F.col("label") == 1.0, F.col("weight")).otherwise(F.lit(0.0))
    neg = F.when(F.col("label") == 1.0, F.lit(0.0)).otherwise(F.col("weight"))
    rows = clean.select(*by, "idx", "val", pos.alias("wp"), neg.alias("wn"))
    totals = rows.groupBy(*by).agg(F.count(F.lit(1)).alias("tn"), F.sum("wp").alias("twp"), F.sum("wn").alias("twn"))
    present = (rows.select(*by, "wp", "wn", F.explode(F.arrays_zip(F.col("idx").alias("f"), F.col("val").alias("v"))).alias("e"))
               .select(*by, "wp", "wn", F.col("e.f").alias("feature_id"), F.col("e.v").alias("v"))
               .join(F.broadcast(cat), "feature_id"))
    bucket = F.least(F.greatest(F.floor(F.col("v")), F.col("lo") - 1), F.col("hi")).cast("bigint")
    present_b = present.groupBy(*by, "feature_id", bucket.alias("g")).agg(
        F.count(F.lit(1)).alias("n"), F.sum("wp").alias("wp"), F.sum("wn").alias("wn"))
    present_tot = present_b.groupBy(*by, "feature_id").agg(F.sum("n").alias("pn"), F.sum("wp").alias("pwp"),
                                                         F.sum("wn").alias("pwn"))
    # Rows where the feature is absent hold 0; their weights are the totals minus the present ones.
    groups = _per_feature(totals, cat)
    absent = (groups.join(present_tot, [*by, "feature_id"], "left")
              .select(*by, "feature_id",
                      F.least(F.greatest(F.lit(0).cast("bigint"), F.col("lo") - 1), F.col("hi")).alias("g"),
                      (F.col("tn") - F.coalesce("pn", F.lit(0))).alias("n"),
                      (F.col("twp") - F.coalesce("pwp", F.lit(0.0))).alias("wp"),
                      (F.col("twn") - F.coalesce("pwn", F.lit(0.0))).alias("wn"))
              .where(F.col("n") > 0))
    buckets = (present_b.unionByName(absent).groupBy(*by, "feature_id", "g")
               .agg(F.sum("n").alias("n"), F.sum("wp").alias("wp"), F.sum("wn").alias("wn")))
    # For rule t: error weight = sum of wn over buckets >= t plus sum of wp over buckets < t.
    rules = groups.select(*by, "feature_id", "tn", "twp", "twn",
                          F.explode(F.sequence(F.col("lo"), F.col("hi"))).alias("t"))
    below = Window.partitionBy(*by, "feature_id").orderBy("g").rowsBetween(Window.unboundedPreceding, 0)
    cum = buckets.withColumn("cwp", F.sum("wp").over(below)).withColumn("cwn", F.sum("wn").over(below))
    # the bucket t-1 carries the sums below t
    keyed = cum.select(*by, "feature_id", (F.col("g") + 1).alias("t"), "cwp", "cwn")
    joined = rules.join(keyed, [*by, "feature_id", "t"], "left")
    # buckets are sparse: carry the last cumulative sum forward along t
    fill = Window.partitionBy(*by, "feature_id").orderBy("t").rowsBetween(Window.unboundedPreceding, 0)
    joined = (joined.withColumn("cwp", F.coalesce(F.last("cwp", ignorenulls=True).over(fill), F.lit(0.0)))
              .withColumn("cwn", F.coalesce(F.last("cwn", ignorenulls=True).over(fill), F.lit(0.0))))
    w = F.col("twp") + F.col("twn")
    err = (F.col("twn") - F.col("cwn")) + F.col("cwp")
    return joined.select(*by, F.col("feature_id").cast("int"), F.col("t").cast("double").alias("threshold"),
                         F.col("tn").alias("n_rows"), w.alias("w"), (err / w).alias("loss"))


def _per_feature(totals: DataFrame, cat: DataFrame) -> DataFrame:
    return (totals.withColumn("_one", F.lit(1))
            .join(F.broadcast(cat.withColumn("_one", F.lit(1))), "_one").drop("_one"))


LOSS_TIE_DIGITS = 12  # decimals at which two rule losses count as equal


def best_rule_by_segment(clean: DataFrame, feature_catalog: DataFrame) -> DataFrame:
    """Per segment (null its own group): the rule with the smallest error, ties to the
    smaller feature, then the smaller threshold."""
    # A sentinel stands in for the null segment so that it joins like any other group.
    rules = threshold_rule_losses(clean.withColumn("_seg", F.coalesce(F.col("segment"), F.lit("\u0000null"))),
                                  feature_catalog, by=["_seg"])
    seg = clean.select(F.coalesce(F.col("segment"), F.lit("\u0000null")).alias("_seg"), "segment").distinct()
    # Losses equal in exact arithmetic can differ in the last bits of their sums, so they are
    # compared at LOSS_TIE_DIGITS decimals and the tie-break on feature and threshold decides.
    tie_loss = F.round(F.col("loss"), LOSS_TIE_DIGITS)
    best = rules.groupBy("_seg").agg(F.min_by(F.struct("feature_id", "threshold", "n_rows", "loss"),
                                              F.struct(tie_loss, "feature_id", "threshold")).alias("b"))
    return best.join(seg, "_seg").select("segment", "b.feature_id", "b.threshold", "b.n_rows", "b.loss")


# --- ridge regression by sufficient statistics ------------------------------------------

RIDGE_FRACTIONS = [1 / 64, 1 / 16, 1 / 8, 1 / 4, 1 / 2, 1.0]
RIDGE_PENALTIES = [1e-4, 1e-3, 1e-2, 0.1, 1.0, 10.0, 100.0]
RIDGE_BUCKETS = 64
VALIDATION_GROUP = -1


def _partial_gram(width: int):
    """Per partition: weighted Z'Z, Z'y, y'y, sum of weights and rows per group, Z = [1, x]."""
    def fn(batches):
        acc: dict[int, list] = {}
        for pdf in batches:
            if pdf.empty:
                continue
            x = np.stack(pdf["features"].to_numpy())
            z = np.hstack([np.ones((len(pdf), 1)), x])
            y = pdf["target"].to_numpy(dtype=float)
            w = pdf["weight"].to_numpy(dtype=float)
            for g, idx in pdf.groupby("g").indices.items():
                zw = z[idx] * w[idx, None]
                part = [zw.T @ z[idx], zw.T @ y[idx], float(np.dot(w[idx] * y[idx], y[idx])), float(w[idx].sum()), len(idx)]
                if g in acc:
                    a = acc[g]
                    acc[g] = [a[0] + part[0], a[1] + part[1], a[2] + part[2], a[3] + part[3], a[4] + part[4]]
                else:
                    acc[g] = part
        if acc:
            yield pd.DataFrame({
                "g": list(acc.keys()),
                "stats": [np.concatenate([a[0].ravel(), a[1], [a[2], a[3], a[4]]]) for a in acc.values()]})
    return fn


STATS_SCHEMA = T.StructType([T.StructField("g", T.IntegerType()), T.StructField("stats", T.ArrayType(T.DoubleType()))])


def _sum_stats(pdf: pd.DataFrame) -> pd.DataFrame:
    total = np.sum(np.stack(pdf["stats"].to_numpy()), axis=0)
    return pd.DataFrame({"g": [int(pdf["g"].iloc[0])], "stats": [total]})


def ridge_losses_by_rung(dense: DataFrame, width: int = 40, fractions=None, penalties=None) -> DataFrame:
    """Validation RMSE of ridge fits for every (rung fraction, penalty) in one data pass.

    ``dense`` holds ``row_id, target, weight, features``.  Validation rows: row_id mod 5 = 0;
    training bucket (row_id div 5) mod 64; a rung of fraction f holds buckets < 64 f.  Each
    partition reduces its rows to Gram matrices per bucket, the buckets are summed across
    partitions, and all fits are solved from the 65 small matrices: the cost of the data pass
    does not grow with the number of penalties or rungs.
    """
    fractions = fractions or RIDGE_FRACTIONS
    penalties = penalties or RIDGE_PENALTIES
    rows = (dense.where(F.col("target").isNotNull())
            .select("features", "target", "weight",
                    F.when(F.col("row_id") % 5 == 0, F.lit(VALIDATION_GROUP))
                    .otherwise(F.pmod(F.floor(F.col("row_id") / 5), F.lit(RIDGE_BUCKETS))).cast("int").alias("g")))
    partial = rows.mapInPandas(_partial_gram(width), STATS_SCHEMA)
    per_group = partial.groupBy("g").applyInPandas(_sum_stats, STATS_SCHEMA)
    k = width + 1

    def solve(pdf: pd.DataFrame) -> pd.DataFrame:
        stats = {int(g): np.asarray(s) for g, s in zip(pdf["g"], pdf["stats"])}
        out = []
        val = stats.get(VALIDATION_GROUP)
        for f in fractions:
            buckets = [g for g in stats if 0 <= g < RIDGE_BUCKETS * f - 1e-9]
            if not buckets or val is None:
                continue
            s = np.sum([stats[g] for g in buckets], axis=0)
            gram, zy, n = s[: k * k].reshape(k, k), s[k * k: k * k + k], s[-1]
            vg, vzy, vyy, vw = val[: k * k].reshape(k, k), val[k * k: k * k + k], val[-3], val[-2]
            for lam in penalties:
                pen = np.eye(k) * lam
                pen[0, 0] = 0.0
                theta = np.linalg.lstsq(gram + pen, zy, rcond=None)[0]
                sse = vyy - 2.0 * theta @ vzy + theta @ vg @ theta
                out.append((float(f), float(lam), int(n), float(np.sqrt(max(sse, 0.0) / vw))))
        return pd.DataFrame(out, columns=["fraction", "lambda", "n_train", "rmse"])

    schema = "fraction double, lambda double, n_train bigint, rmse double"
    # 65 rows of (width+1)^2 numbers: the fit step is bounded by the model size, not the data.
    return per_group.withColumn("_all", F.lit(0)).groupBy("_all").applyInPandas(
        lambda pdf: solve(pdf.drop(columns=["_all"])), schema)
