"""Supervised binning and split search, as table jobs.

The statistics a regression tree is made of -- value counts, equal-frequency thresholds,
binned rows, bootstrap weights, per-bin sums and the best cut per feature -- are computed
with grouped aggregates and windows.  Features are read sparse: only present entries are
exploded, and absent entries (value 0) are added per feature from row totals.
"""

from __future__ import annotations

import math

from pyspark import StorageLevel
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from confsearch.functions import rng
from confsearch.functions.normal import let

DEFAULT_MAX_BINS = 32
GAIN_TIE_DIGITS = 12  # decimals at which two split gains count as equal
SAMPLED_ROWS_FLOOR = 10_000  # the sampled quantile scan reads max(max_bins**2, this) rows


def catalog_kinds(feature_catalog: DataFrame) -> list[tuple[int, str, int | None]]:
    """(feature_id, kind, arity) of the fixed 40-row catalog, by id."""
    rows = feature_catalog.select("feature_id", "kind", "arity").orderBy("feature_id").collect()
    return [(int(r[0]), r[1], None if r[2] is None else int(r[2])) for r in rows]


def value_counts(clean: DataFrame, feature_catalog: DataFrame, kinds: tuple[str, ...] | None = None) -> DataFrame:
    """``feature_id, value, cnt``: rows per distinct value of every feature (absent = 0.0)."""
    cat = feature_catalog.select("feature_id", "kind")
    if kinds:
        cat = cat.where(F.col("kind").isin(*kinds))
    cat = F.broadcast(cat.select("feature_id"))
    present = (clean.select(F.explode(F.arrays_zip(F.col("idx").alias("feature_id"), F.col("val").alias("value"))).alias("e"))
               .select(F.col("e.feature_id").alias("feature_id"), (F.col("e.value") + F.lit(0.0)).alias("value"), F.lit(1).cast("bigint").alias("cnt"))
               .join(cat, "feature_id"))
    # feature 0 stands for all rows; absent values join the present ones before these are counted, so they are shuffled once
    rows = clean.select(F.explode(F.concat("idx", F.array(F.lit(0)))).alias("feature_id")).groupBy("feature_id").agg(F.count(F.lit(1)).alias("rows"))
    absent = (attach(cat, rows.where("feature_id = 0").select(F.col("rows").alias("n_rows")))
              .join(rows, "feature_id", "left")
              .select("feature_id", F.lit(0.0).alias("value"), (F.col("n_rows") - F.coalesce("rows", F.lit(0))).alias("cnt"))
              .where(F.col("cnt") > 0))
    return present.unionByName(absent).groupBy("feature_id", "value").agg(F.sum("cnt").alias("cnt"))


def attach(df: DataFrame, one_row: DataFrame) -> DataFrame:
    """Add the columns of a one-row aggregate to every row (a broadcast join on a constant)."""
    return (df.withColumn("_one", F.lit(1))
            .join(F.broadcast(one_row.withColumn("_one", F.lit(1))), "_one").drop("_one"))


def feature_profile(clean: DataFrame, feature_catalog: DataFrame, max_bins: int = DEFAULT_MAX_BINS) -> DataFrame:
    """Per feature: rows, present values, distinct values, bins, and whether it is ordered."""
    vc = value_counts(clean, feature_catalog)
    distinct = vc.groupBy("feature_id").agg(F.count(F.lit(1)).alias("n_distinct"))
    present = (clean.select(F.explode("idx").alias("feature_id")).groupBy("feature_id")
               .agg(F.count(F.lit(1)).alias("present")))
    totals = clean.agg(F.count(F.lit(1)).alias("n_rows"), F.count_distinct("label").alias("_classes"))
    prof = (attach(feature_catalog.select("feature_id", "kind", "arity"), totals)
            .join(present, "feature_id", "left").join(distinct, "feature_id", "left"))
    bins = F.when(F.col("kind") == "categorical", F.col("arity")).otherwise(F.least(F.lit(max_bins), F.col("n_rows")))
    ordered = ~((F.col("kind") == "categorical") & (F.col("arity") > 2) & (F.col("_classes") > 2))
    return prof.select("feature_id", "kind", "n_rows", F.coalesce("present", F.lit(0)).cast("bigint").alias("present"),
                       F.coalesce("n_distinct", F.lit(0)).cast("bigint").alias("n_distinct"),
                       bins.cast("int").alias("bins"), ordered.alias("ordered"))


def count_below(ascending: Column, value: Column, size: int) -> Column:
    """How many of the ``size - 1`` entries of ``ascending`` are below ``value``, by halving; ``size`` is a power of two."""
    steps = F.array(*[F.lit(size >> k) for k in range(1, size.bit_length())])
    return F.aggregate(steps, F.lit(0), lambda at, step: F.when(F.element_at(ascending, at + step) < value, at + step).otherwise(at))


SLICES = 64  # ranges that a feature's values are dealt in, a power of two


def _running_counts(vc: DataFrame) -> DataFrame:
    """``vc`` with ``i``, the number of its feature's values up to this one, and ``c``, the rows that have them.

    A feature's values are cut into ranges of about equal size, which tasks count side by side; what comes
    before a range is known from a small table. The borders only balance the work, so they may be approximate."""
    shares = [k / SLICES for k in range(1, SLICES)]
    found = vc.groupBy("feature_id").agg(F.percentile_approx("value", shares, 10 * SLICES).alias("_borders"))
    borders = vc.sparkSession.createDataFrame(found.collect(), found.schema)  # a row per feature of the fixed catalog
    dealt = vc.join(F.broadcast(borders), "feature_id").select(
        "feature_id", "value", "cnt", count_below(F.col("_borders"), F.col("value"), SLICES).alias("_slice"))
    earlier = Window.partitionBy("feature_id").orderBy("_slice").rowsBetween(Window.unboundedPreceding, -1)
    before = dealt.groupBy("feature_id", "_slice").agg(F.count(F.lit(1)).alias("_i"), F.sum("cnt").alias("_c")).select(
        "feature_id", "_slice", *[F.coalesce(F.sum(n).over(earlier), F.lit(0)).alias(n) for n in ("_i", "_c")])
    inside = Window.partitionBy("feature_id", "_slice").orderBy("value").rowsBetween(Window.unboundedPreceding, 0)
    local = dealt.select("*", F.count(F.lit(1)).over(inside).alias("i"), F.sum("cnt").over(inside).alias("c"))
    return local.join(F.broadcast(before), ["feature_id", "_slice"]).select(
        "feature_id", "value", "cnt", (F.col("i") + F.col("_i")).alias("i"), (F.col("c") + F.col("_c")).alias("c"))


def thresholds_from_counts(vc: DataFrame, max_bins: int = DEFAULT_MAX_BINS) -> DataFrame:
    """Equal-frequency cut points from exact value counts: ``feature_id, cut_no, threshold``.

    Few distinct values: every midpoint.  Otherwise, with stride N/(s+1), cut j sits at the
    first index i >= 2 whose count midpoint (C[i-1]+C[i])/2 exceeds j*stride, pushed past the
    previous cut.  The first such index is 2 plus the number of midpoints <= j*stride; that is
    counted with integer arithmetic from a histogram over j, so no value list is ever walked.
    """
    s = max_bins - 1
    vc = vc.persist(StorageLevel.MEMORY_AND_DISK)
    indexed = _running_counts(vc).persist(StorageLevel.MEMORY_AND_DISK)
    # one row per feature, and later one per cut: small enough to go to the values, which stay where they are
    per = indexed.groupBy("feature_id").agg(F.max("i").alias("m"), F.sum("cnt").alias("n"))
    few = (per.where((F.col("m") > 1) & (F.col("m") - 1 <= s))
           .select("feature_id", F.explode(F.sequence(F.lit(2).cast("bigint"), F.col("m"))).alias("ij"))
           .select("feature_id", (F.col("ij") - 2).cast("int").alias("cut_no"), "ij"))
    many = indexed.where("i > 1").join(F.broadcast(per.where(F.col("m") - 1 > s)), "feature_id")
    twice_mid = F.col("c") * 2 - F.col("cnt")  # C[i-1] + C[i]
    num = twice_mid * F.lit(s + 1)
    den = F.col("n") * 2
    # smallest j with midpoint <= j * stride, in integers: ceil(num / den)
    j0 = F.floor((num + den - F.lit(1)) / den).cast("bigint")
    hist = many.select("feature_id", j0.alias("j")).where(F.col("j") <= s).groupBy("feature_id", "j").agg(
        F.count(F.lit(1)).alias("h"))
    targets = (per.where(F.col("m") - 1 > s)
               .select("feature_id", "m", F.explode(F.sequence(F.lit(1), F.lit(s))).alias("j"))
               .withColumn("j", F.col("j").cast("bigint"))
               .join(hist, ["feature_id", "j"], "left"))
    upto = Window.partitionBy("feature_id").orderBy("j").rowsBetween(Window.unboundedPreceding, 0)
    targets = (targets.withColumn("f", F.lit(2) + F.sum(F.coalesce("h", F.lit(0))).over(upto))
               .withColumn("ij", F.col("j") + F.max(F.col("f") - F.col("j")).over(upto))
               .where(F.col("ij") <= F.col("m")))
    numbered = targets.withColumn("cut_no", (F.row_number().over(Window.partitionBy("feature_id").orderBy("j")) - 1).cast("int"))
    cuts = few.unionByName(numbered.select("feature_id", "cut_no", "ij"))
    sides = cuts.select("feature_id", "cut_no", F.explode(F.array(F.col("ij") - 1, F.col("ij"))).alias("i"))
    # at most max_bins - 1 cuts per feature of the fixed catalog: a bounded result, computed
    # once here so the sorted value table is scanned from cache by every branch above
    result = indexed.join(F.broadcast(sides), ["feature_id", "i"]).groupBy("feature_id", "cut_no").agg((F.sum("value") / 2.0).alias("threshold"))
    rows = result.collect()
    indexed.unpersist()
    vc.unpersist()
    return vc.sparkSession.createDataFrame(rows, result.schema)


def split_thresholds(clean: DataFrame, feature_catalog: DataFrame, max_bins: int = DEFAULT_MAX_BINS) -> DataFrame:
    """Exact equal-frequency thresholds of the continuous and integer features."""
    return thresholds_from_counts(value_counts(clean, feature_catalog, ("continuous", "integer")), max_bins)


def sampled_rows(clean: DataFrame, max_bins: int = DEFAULT_MAX_BINS, key: int = 0) -> DataFrame:
    """A reproducible sample of about max(max_bins**2, 10000) rows (all rows when fewer)."""
    target = max(max_bins * max_bins, SAMPLED_ROWS_FLOOR)
    n = clean.count()
    if n <= target:
        return clean
    return clean.where(rng.uniform(F.col("row_id"), F.lit(key), F.lit("quantile")) < F.lit(target / n))


def approx_split_thresholds(clean: DataFrame, feature_catalog: DataFrame, max_bins: int = DEFAULT_MAX_BINS,
                            key: int = 0) -> DataFrame:
    """Equal-frequency thresholds from a bounded row sample instead of all rows."""
    return split_thresholds(sampled_rows(clean, max_bins, key), feature_catalog, max_bins)


def threshold_table(thresholds: DataFrame, kinds: list[tuple[int, str, int | None]]) -> list[list[float]]:
    """Thresholds per feature in catalog order (at most max_bins - 1 each: a bounded table)."""
    by_feature: dict[int, list[tuple[int, float]]] = {}
    for r in thresholds.collect():
        by_feature.setdefault(int(r["feature_id"]), []).append((int(r["cut_no"]), float(r["threshold"])))
    return [[t for _, t in sorted(by_feature.get(fid, []))] for fid, _, _ in kinds]


def bin_column(clean: DataFrame, kinds: list[tuple[int, str, int | None]], table: list[list[float]]) -> Column:
    """Bins of every feature: thresholds strictly below the value; categories keep their id."""
    size = 1 << max([1, *(len(row).bit_length() for row in table)])
    thr = F.array(*[F.array(*[F.lit(t) for t in row + [math.inf] * (size - 1 - len(row))]) for row in table])
    categorical = F.array(*[F.lit(kind == "categorical") for _, kind, _ in kinds])
    absent = F.array(*[F.lit(sum(t < 0 for t in row)) for row in table])
    # only present values are searched for; position 0 of a feature, absent from the row, leads to the null in front
    present = F.zip_with("idx", "val", lambda i, x: F.when(F.try_element_at(categorical, i), x.cast("int"))
                         .otherwise(count_below(F.try_element_at(thr, i), x, size)))
    return let(F.concat(F.array(F.lit(None).cast("int")), present), lambda found: F.transform(
        absent, lambda bin_, j: F.coalesce(F.element_at(found, (F.array_position("idx", j + 1) + 1).cast("int")), bin_)))


def bin_rows(clean: DataFrame, feature_catalog: DataFrame, max_bins: int = DEFAULT_MAX_BINS,
             thresholds: DataFrame | None = None) -> DataFrame:
    """``row_id, label, weight, bins`` with one bin per catalog feature."""
    kinds = catalog_kinds(feature_catalog)
    thr = thresholds if thresholds is not None else split_thresholds(clean, feature_catalog, max_bins)
    table = threshold_table(thr, kinds)
    return clean.select("row_id", "label", "weight", "target", bin_column(clean, kinds, table).alias("bins"))


def bootstrap_weights(clean: DataFrame, trees: int = 10, rate: float = 1.0, key: int = 0) -> DataFrame:
    """``row_id, tree, copies``: Poisson(rate) copies per tree (always 1 with one tree);
    rows drawn zero times are left out."""
    rows = clean.select("row_id", F.explode(F.sequence(F.lit(0), F.lit(trees - 1))).alias("tree"))
    copies = F.lit(1) if trees == 1 else rng.poisson(rate, F.col("row_id"), F.col("tree"), F.lit(key), F.lit("bag"))
    return rows.select("row_id", F.col("tree").cast("int"), copies.cast("int").alias("copies")).where(F.col("copies") > 0)


def features_per_node(rule: str, n_features: int, n: int | None = None, fraction: float | None = None) -> int:
    """Size of a node's feature subset by rule: all, sqrt, log2, onethird, n or fraction."""
    if rule == "all":
        return n_features
    if rule == "sqrt":
        return int(math.ceil(math.sqrt(n_features)))
    if rule == "log2":
        return max(1, int(math.ceil(math.log2(n_features))))
    if rule == "onethird":
        return int(math.ceil(n_features / 3.0))
    if rule == "fraction":
        return int(math.ceil(n_features * float(fraction)))
    if rule == "n":
        return min(int(n), n_features)
    raise ValueError(f"unknown features-per-node rule {rule!r}")


def feature_subsets(spark, feature_catalog: DataFrame, trees: int = 10, nodes: int = 63, rule: str = "onethird",
                    n: int | None = None, fraction: float | None = None, key: int = 0) -> DataFrame:
    """``tree, node, feature_id``: k features per node, every k-subset equally likely
    (the k smallest keyed uniforms among the node's features)."""
    ids = [int(r[0]) for r in feature_catalog.select("feature_id").orderBy("feature_id").collect()]
    k = features_per_node(rule, len(ids), n, fraction)
    grid = (spark.range(trees * nodes)
            .select((F.col("id") / nodes).cast("int").alias("tree"), (F.col("id") % nodes + 1).cast("int").alias("node"))
            .withColumn("feature_id", F.explode(F.array(*[F.lit(i) for i in ids]))))
    order = rng.uniform(F.col("tree"), F.col("node"), F.col("feature_id"), F.lit(key), F.lit("subset"))
    w = Window.partitionBy("tree", "node").orderBy(order, F.col("feature_id"))
    return grid.withColumn("_r", F.row_number().over(w)).where(F.col("_r") <= k).select("tree", "node", "feature_id")


def bin_statistics(binned: DataFrame, feature_catalog: DataFrame, target: str = "label") -> DataFrame:
    """``feature_id, bin, n, w, wy, wyy`` over the binned rows (one root node)."""
    ids = [int(r[0]) for r in feature_catalog.select("feature_id").orderBy("feature_id").collect()]
    rows = binned.where(F.col(target).isNotNull()) if target != "label" else binned
    y = F.col(target)
    exploded = rows.select(F.col("weight").alias("w"), y.alias("y"),
                           F.posexplode("bins").alias("_p", "bin"))
    fid = F.element_at(F.array(*[F.lit(i) for i in ids]), F.col("_p") + 1)
    return (exploded.groupBy(fid.alias("feature_id"), "bin")
            .agg(F.count(F.lit(1)).alias("n"), F.sum("w").alias("w"), F.sum(F.col("w") * F.col("y")).alias("wy"),
                 F.sum(F.col("w") * F.col("y") * F.col("y")).alias("wyy")))


def _impurity(w: Column, wy: Column, wyy: Column) -> Column:
    return F.when(w > 0, wyy / w - (wy / w) * (wy / w)).otherwise(F.lit(0.0))


def _score_cuts(df: DataFrame, min_rows: int, min_gain: float) -> DataFrame:
    """Gain of each cut given left sums (nL, wL, wyL, wyyL) and the feature totals."""
    wr, wyr, wyyr = (F.col("tw") - F.col("wL")), (F.col("twy") - F.col("wyL")), (F.col("twyy") - F.col("wyyL"))
    nr = F.col("tn") - F.col("nL")
    imp_l = _impurity(F.col("wL"), F.col("wyL"), F.col("wyyL"))
    imp_r = _impurity(wr, wyr, wyyr)
    gain = _impurity(F.col("tw"), F.col("twy"), F.col("twyy")) - (F.col("wL") * imp_l + wr * imp_r) / F.col("tw")
    return (df.withColumn("gain", gain).withColumn("w_left", F.col("wL")).withColumn("w_right", wr)
            .withColumn("imp_left", imp_l).withColumn("imp_right", imp_r)
            .withColumn("valid", (F.col("nL") >= min_rows) & (nr >= min_rows) & (F.col("gain") >= min_gain)))


def _with_totals(stats: DataFrame) -> DataFrame:
    tot = stats.groupBy("feature_id").agg(F.sum("n").alias("tn"), F.sum("w").alias("tw"), F.sum("wy").alias("twy"),
                                          F.sum("wyy").alias("twyy"))
    return stats.join(tot, "feature_id")


def best_continuous_split(stats: DataFrame, thresholds: DataFrame, feature_catalog: DataFrame,
                          min_rows: int = 1, min_gain: float = 0.0) -> DataFrame:
    """Best cut per continuous or integer feature: prefix sums over bins, largest gain."""
    ordered = feature_catalog.where(F.col("kind").isin("continuous", "integer")).select("feature_id")
    s = _with_totals(stats.join(F.broadcast(ordered), "feature_id"))
    upto = Window.partitionBy("feature_id").orderBy("bin").rowsBetween(Window.unboundedPreceding, 0)
    s = (s.withColumn("nL", F.sum("n").over(upto)).withColumn("wL", F.sum("w").over(upto))
         .withColumn("wyL", F.sum("wy").over(upto)).withColumn("wyyL", F.sum("wyy").over(upto)))
    cuts = _score_cuts(s, min_rows, min_gain).where("valid")
    best = (cuts.groupBy("feature_id").agg(F.max_by(F.struct("bin", "gain", "w_left", "w_right", "imp_left", "imp_right"),
                                                    F.struct(F.col("gain"), -F.col("bin"))).alias("b"))
            .select("feature_id", "b.*"))
    thr = thresholds.select("feature_id", F.col("cut_no").alias("bin"), "threshold")
    return best.join(thr, ["feature_id", "bin"], "left")


def best_categorical_split(stats: DataFrame, feature_catalog: DataFrame, min_rows: int = 1,
                           min_gain: float = 0.0) -> DataFrame:
    """Best two-way split per categorical feature, categories ordered by mean label."""
    cat = feature_catalog.where(F.col("kind") == "categorical").select("feature_id")
    s = _with_totals(stats.join(F.broadcast(cat), "feature_id").where(F.col("w") > 0))
    order = Window.partitionBy("feature_id").orderBy(F.col("wy") / F.col("w"), F.col("bin"))
    upto = order.rowsBetween(Window.unboundedPreceding, 0)
    s = (s.withColumn("pos", F.row_number().over(order))
         .withColumn("nL", F.sum("n").over(upto)).withColumn("wL", F.sum("w").over(upto))
         .withColumn("wyL", F.sum("wy").over(upto)).withColumn("wyyL", F.sum("wyy").over(upto))
         .withColumn("left", F.collect_list("bin").over(upto)))
    cuts = _score_cuts(s, min_rows, min_gain).where("valid")
    best = cuts.groupBy("feature_id").agg(
        F.max_by(F.struct(F.array_sort("left").alias("left_categories"), "gain", "w_left", "w_right", "imp_left",
                          "imp_right"), F.struct(F.col("gain"), -F.col("pos"))).alias("b"))
    return best.select("feature_id", "b.*")


def best_subset_split(stats: DataFrame, feature_catalog: DataFrame, max_arity: int = 12, min_rows: int = 1,
                      min_gain: float = 0.0) -> DataFrame:
    """Best grouping of each low-arity categorical feature over all 2^(k-1)-1 two-way splits.
    The side holding the largest category is the right side; the left side is a bit mask."""
    cat = (feature_catalog.where((F.col("kind") == "categorical") & (F.col("arity") <= max_arity))
           .select("feature_id", "arity"))
    per = (stats.join(F.broadcast(cat), "feature_id")
           .groupBy("feature_id", "arity")
           .agg(F.collect_list(F.struct("bin", "n", "w", "wy", "wyy")).alias("cats"),
                F.sum("n").alias("tn"), F.sum("w").alias("tw"), F.sum("wy").alias("twy"), F.sum("wyy").alias("twyy")))
    masks = per.withColumn("mask", F.explode(F.sequence(F.lit(1).cast("bigint"),
                                                        (F.pow(F.lit(2), F.col("arity") - 1) - 1).cast("bigint"))))

    def left_sum(field):
        return F.aggregate("cats", F.lit(0.0), lambda acc, c: acc + F.when(
            (c["bin"] < F.col("arity") - 1) & (F.col("mask").bitwiseAND(F.pow(F.lit(2), c["bin"]).cast("bigint")) != 0),
            c[field].cast("double")).otherwise(F.lit(0.0)))

    masks = (masks.withColumn("nL", left_sum("n")).withColumn("wL", left_sum("w"))
             .withColumn("wyL", left_sum("wy")).withColumn("wyyL", left_sum("wyy")))
    cuts = _score_cuts(masks, min_rows, min_gain).where("valid")
    # equal gains (masks that differ only in empty categories) may differ in their last bits
    best = cuts.groupBy("feature_id").agg(F.max_by(F.struct("mask", "gain", "arity"),
                                                   F.struct(F.round("gain", GAIN_TIE_DIGITS), -F.col("mask"))).alias("b"))
    left = F.filter(F.sequence(F.lit(0), F.col("b.arity") - 2),
                    lambda c: F.col("b.mask").bitwiseAND(F.pow(F.lit(2), c).cast("bigint")) != 0)
    return best.select("feature_id", left.alias("left_categories"), F.col("b.gain").alias("gain"))


def best_split_at_root(stats: DataFrame, continuous: DataFrame, categorical: DataFrame, max_depth: int = 20) -> DataFrame:
    """The root node's split: the best candidate over all features, or a leaf."""
    cands = (continuous.select("feature_id", "gain", "imp_left", "imp_right")
             .unionByName(categorical.select("feature_id", "gain", "imp_left", "imp_right")))
    best = cands.agg(F.max_by(F.struct("feature_id", "gain", "imp_left", "imp_right"),
                              F.struct(F.col("gain"), -F.col("feature_id"))).alias("b"))
    # Every feature's bins cover all rows once, so any one feature gives the node totals.
    first = stats.agg(F.min("feature_id").alias("feature_id"))
    node = stats.join(first, "feature_id").agg(F.sum("wy").alias("wy"), F.sum("w").alias("w"))
    leaf = F.col("b").isNull() | (F.col("b.gain") <= 0) | F.lit(max_depth <= 0)
    return attach(node, best).select(
        F.lit(1).cast("bigint").alias("node_id"), leaf.alias("is_leaf"),
        F.when(~leaf, F.col("b.feature_id")).alias("feature_id"), F.when(~leaf, F.col("b.gain")).alias("gain"),
        (F.col("wy") / F.col("w")).alias("prediction"),
        F.when(~leaf, F.col("b.imp_left") <= 0).alias("left_pure"),
        F.when(~leaf, F.col("b.imp_right") <= 0).alias("right_pure"))
