"""Jobs behind tree training: feature profiles, thresholds, binning, bagging, split search,
and bulk evaluation of rule and ridge configurations."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from confsearch.jobs.data import _CLEAN_CTE
from confsearch.operators import bins, rules
from confsearch.sources import examples as ex
from confsearch.sources.tables import Tables
from confsearch.storage import cut_lineage


def _clean(t: Tables) -> DataFrame:
    return ex.clean_examples(t.examples)


def feature_profile(spark: SparkSession, data_dir: str, max_bins: int = bins.DEFAULT_MAX_BINS) -> DataFrame:
    """Rows, present values, distinct values, bins and ordering per feature."""
    t = Tables(spark, data_dir)
    return bins.feature_profile(_clean(t), t.feature_catalog, max_bins)


FEATURE_PROFILE_SQL = "WITH" + _CLEAN_CTE + """,
totals AS (SELECT count(*) AS n_rows, count(DISTINCT label) AS classes FROM clean),
present AS (SELECT e.i AS feature_id, count(*) AS present FROM clean, unnest(idx) AS e(i) GROUP BY e.i),
dense AS (
  SELECT f.feature_id, coalesce(c.val[list_position(c.idx, f.feature_id)], 0.0) + 0.0 AS value
  FROM clean c CROSS JOIN feature_catalog f
),
distinct_values AS (SELECT feature_id, count(DISTINCT value) AS n_distinct FROM dense GROUP BY feature_id)
SELECT f.feature_id::INT AS feature_id, f.kind, t.n_rows::BIGINT AS n_rows,
       coalesce(p.present, 0)::BIGINT AS present, coalesce(d.n_distinct, 0)::BIGINT AS n_distinct,
       (CASE WHEN f.kind = 'categorical' THEN f.arity ELSE least(32, t.n_rows) END)::INT AS bins,
       NOT (f.kind = 'categorical' AND f.arity > 2 AND t.classes > 2) AS ordered
FROM feature_catalog f CROSS JOIN totals t
LEFT JOIN present p ON p.feature_id = f.feature_id
LEFT JOIN distinct_values d ON d.feature_id = f.feature_id
"""


def split_thresholds(spark: SparkSession, data_dir: str, max_bins: int = bins.DEFAULT_MAX_BINS) -> DataFrame:
    """Exact equal-frequency cut points per continuous and integer feature."""
    t = Tables(spark, data_dir)
    return bins.split_thresholds(_clean(t), t.feature_catalog, max_bins)


SPLIT_THRESHOLDS_SQL = "WITH" + _CLEAN_CTE + """,
dense AS (
  SELECT f.feature_id, coalesce(c.val[list_position(c.idx, f.feature_id)], 0.0) + 0.0 AS value
  FROM clean c CROSS JOIN feature_catalog f WHERE f.kind IN ('continuous', 'integer')
),
counts AS (SELECT feature_id, value, count(*) AS cnt FROM dense GROUP BY feature_id, value),
indexed AS (
  SELECT feature_id, value, cnt, row_number() OVER w AS i, sum(cnt) OVER w AS c, lag(value) OVER w AS v_prev
  FROM counts WINDOW w AS (PARTITION BY feature_id ORDER BY value)
),
per AS (SELECT feature_id, max(i) AS m, sum(cnt) AS n FROM indexed GROUP BY feature_id),
few AS (
  SELECT x.feature_id, (x.i - 2)::INT AS cut_no, (x.v_prev + x.value) / 2.0 AS threshold
  FROM indexed x JOIN per p ON p.feature_id = x.feature_id
  WHERE p.m - 1 <= 31 AND x.i >= 2
),
targets AS (SELECT feature_id, m, n, unnest(range(1, 32)) AS j FROM per WHERE m - 1 > 31),
firsts AS (
  -- f_j: the least i whose count midpoint (C[i-1] + C[i]) / 2 exceeds j * N / 32, in integers
  SELECT t.feature_id, t.j, t.m,
         coalesce(min(x.i) FILTER (WHERE (2 * x.c - x.cnt) * 32 > 2 * t.j * t.n), t.m + 1) AS f
  FROM targets t JOIN indexed x ON x.feature_id = t.feature_id
  GROUP BY t.feature_id, t.j, t.m
),
pushed AS (
  SELECT feature_id, j, m,
         j + greatest(1, max(f - j) OVER (PARTITION BY feature_id ORDER BY j
                                          ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW)) AS ij
  FROM firsts
),
many AS (
  SELECT p.feature_id, (row_number() OVER (PARTITION BY p.feature_id ORDER BY p.j) - 1)::INT AS cut_no,
         (x.v_prev + x.value) / 2.0 AS threshold
  FROM pushed p JOIN indexed x ON x.feature_id = p.feature_id AND x.i = p.ij
  WHERE p.ij <= p.m
)
SELECT feature_id::INT AS feature_id, cut_no, threshold FROM few
UNION ALL
SELECT feature_id::INT AS feature_id, cut_no, threshold FROM many
"""


def approx_quantile_thresholds(spark: SparkSession, data_dir: str, max_bins: int = bins.DEFAULT_MAX_BINS) -> DataFrame:
    """Cut points from a bounded row sample."""
    t = Tables(spark, data_dir)
    return bins.approx_split_thresholds(_clean(t), t.feature_catalog, max_bins)


def bin_rows(spark: SparkSession, data_dir: str, max_bins: int = bins.DEFAULT_MAX_BINS) -> DataFrame:
    """Bin numbers of every row's 40 features."""
    t = Tables(spark, data_dir)
    clean = _clean(t).persist()  # read for the thresholds, and again for the rows
    return bins.bin_rows(clean, t.feature_catalog, max_bins).select("row_id", "label", "weight", "bins")


def bootstrap_weights(spark: SparkSession, data_dir: str, trees: int = 10, rate: float = 1.0, key: int = 0) -> DataFrame:
    """Poisson bootstrap copies per (row, tree)."""
    return bins.bootstrap_weights(_clean(Tables(spark, data_dir)), trees, rate, key)


def feature_subsets_per_node(spark: SparkSession, data_dir: str, trees: int = 10, nodes: int = 63,
                             rule: str = "onethird", key: int = 0) -> DataFrame:
    """Random feature subset per tree node."""
    return bins.feature_subsets(spark, Tables(spark, data_dir).feature_catalog, trees, nodes, rule, key=key)


def _stats(t: Tables, max_bins: int, target: str = "label"):
    """Per-bin sums and thresholds. The sums are a few rows per feature and are added up once, however often a split search reads them."""
    clean = _clean(t).persist()
    thr = bins.split_thresholds(clean, t.feature_catalog, max_bins)
    binned = bins.bin_rows(clean, t.feature_catalog, max_bins, thresholds=thr)
    stats = cut_lineage(bins.bin_statistics(binned, t.feature_catalog, target))
    clean.unpersist()
    return stats, thr


def bin_sufficient_stats(spark: SparkSession, data_dir: str, max_bins: int = bins.DEFAULT_MAX_BINS,
                         target: str = "label") -> DataFrame:
    """Weighted count, label and squared label per (feature, bin)."""
    stats, _ = _stats(Tables(spark, data_dir), max_bins, target)
    return stats.select(F.col("feature_id").cast("int"), "bin", "n", "w", "wy", "wyy")


def best_continuous_split(spark: SparkSession, data_dir: str, max_bins: int = bins.DEFAULT_MAX_BINS) -> DataFrame:
    """Best variance-reduction cut per continuous or integer feature."""
    t = Tables(spark, data_dir)
    stats, thr = _stats(t, max_bins)
    return (bins.best_continuous_split(stats, thr, t.feature_catalog)
            .select(F.col("feature_id").cast("int"), "bin", "threshold", "gain", "w_left", "w_right"))


def best_categorical_split(spark: SparkSession, data_dir: str, max_bins: int = bins.DEFAULT_MAX_BINS) -> DataFrame:
    """Best two-way split per categorical feature by mean-label order."""
    t = Tables(spark, data_dir)
    stats, _ = _stats(t, max_bins)
    return (bins.best_categorical_split(stats, t.feature_catalog)
            .select(F.col("feature_id").cast("int"), "left_categories", "gain", "w_left", "w_right"))


def best_subset_split(spark: SparkSession, data_dir: str, max_arity: int = 12,
                      max_bins: int = bins.DEFAULT_MAX_BINS) -> DataFrame:
    """Best grouping of each low-arity categorical feature over all two-way splits."""
    t = Tables(spark, data_dir)
    stats, _ = _stats(t, max_bins)
    return bins.best_subset_split(stats, t.feature_catalog, max_arity).select(
        F.col("feature_id").cast("int"), "left_categories", "gain")


def best_split_per_node(spark: SparkSession, data_dir: str, max_bins: int = bins.DEFAULT_MAX_BINS,
                        max_depth: int = 20) -> DataFrame:
    """The root node's best split across all features, or a leaf."""
    t = Tables(spark, data_dir)
    stats, thr = _stats(t, max_bins)
    cont = bins.best_continuous_split(stats, thr, t.feature_catalog)
    cat = bins.best_categorical_split(stats, t.feature_catalog)
    return bins.best_split_at_root(stats, cont, cat, max_depth).select(
        "node_id", "is_leaf", F.col("feature_id").cast("int"), "gain", "prediction", "left_pure", "right_pure")


def threshold_rule_losses(spark: SparkSession, data_dir: str) -> DataFrame:
    """Weighted error of every one-feature threshold rule."""
    t = Tables(spark, data_dir)
    return rules.threshold_rule_losses(_clean(t), t.feature_catalog)


def best_rule_by_segment(spark: SparkSession, data_dir: str) -> DataFrame:
    """The lowest-error threshold rule within each data segment."""
    t = Tables(spark, data_dir)
    return rules.best_rule_by_segment(_clean(t), t.feature_catalog)


def ridge_losses_by_rung(spark: SparkSession, data_dir: str) -> DataFrame:
    """Validation RMSE of ridge fits per rung sample and penalty, from one data pass."""
    t = Tables(spark, data_dir)
    dense = ex.assemble_dense(_clean(t)).join(_clean(t).select("row_id", "target"), "row_id")
    return rules.ridge_losses_by_rung(dense)


_BINNED_CTE = """ thresholds AS (""" + SPLIT_THRESHOLDS_SQL + """),""" + _CLEAN_CTE + """,
cells AS (
  SELECT c.row_id, c.label, c.weight, f.feature_id, f.kind,
         coalesce(c.val[list_position(c.idx, f.feature_id)], 0.0) + 0.0 AS value
  FROM clean c CROSS JOIN feature_catalog f
),
binned AS (
  SELECT x.row_id, x.label, x.weight, x.feature_id,
         CASE WHEN x.kind = 'categorical' THEN trunc(x.value)::INT
              ELSE count(t.threshold)::INT END AS bin
  FROM cells x LEFT JOIN thresholds t ON t.feature_id = x.feature_id AND t.threshold < x.value
  GROUP BY x.row_id, x.label, x.weight, x.feature_id, x.kind, x.value
)"""

BIN_ROWS_SQL = "WITH" + _BINNED_CTE + """
SELECT row_id, label, weight, list(bin ORDER BY feature_id) AS bins FROM binned GROUP BY row_id, label, weight
"""

BIN_SUFFICIENT_STATS_SQL = "WITH" + _BINNED_CTE + """
SELECT feature_id::INT AS feature_id, bin, count(*)::BIGINT AS n, sum(weight) AS w, sum(weight * label) AS wy,
       sum(weight * label * label) AS wyy
FROM binned GROUP BY feature_id, bin
"""


BEST_CONTINUOUS_SPLIT_SQL = "WITH" + _BINNED_CTE + """,
stats AS (
  SELECT b.feature_id, b.bin, count(*) AS n, sum(b.weight) AS w, sum(b.weight * b.label) AS wy,
         sum(b.weight * b.label * b.label) AS wyy
  FROM binned b JOIN feature_catalog f ON f.feature_id = b.feature_id
  WHERE f.kind IN ('continuous', 'integer')
  GROUP BY b.feature_id, b.bin
),
running AS (
  SELECT feature_id, bin,
         sum(n) OVER upto AS nl, sum(w) OVER upto AS wl, sum(wy) OVER upto AS wyl, sum(wyy) OVER upto AS wyyl,
         sum(n) OVER whole AS tn, sum(w) OVER whole AS tw, sum(wy) OVER whole AS twy, sum(wyy) OVER whole AS twyy
  FROM stats
  WINDOW upto AS (PARTITION BY feature_id ORDER BY bin ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW),
         whole AS (PARTITION BY feature_id)
),
sides AS (SELECT *, tw - wl AS wr, twy - wyl AS wyr, twyy - wyyl AS wyyr, tn - nl AS nr FROM running),
scored AS (
  SELECT *,
         (CASE WHEN tw > 0 THEN twyy / tw - (twy / tw) * (twy / tw) ELSE 0 END)
         - (wl * (CASE WHEN wl > 0 THEN wyyl / wl - (wyl / wl) * (wyl / wl) ELSE 0 END)
            + wr * (CASE WHEN wr > 0 THEN wyyr / wr - (wyr / wr) * (wyr / wr) ELSE 0 END)) / tw AS gain
  FROM sides
),
best AS (
  SELECT * FROM scored WHERE nl >= 1 AND nr >= 1 AND gain >= 0
  QUALIFY row_number() OVER (PARTITION BY feature_id ORDER BY gain DESC, bin) = 1
)
SELECT b.feature_id::INT AS feature_id, b.bin::INT AS bin, t.threshold, b.gain, b.wl AS w_left, b.wr AS w_right
FROM best b JOIN thresholds t ON t.feature_id = b.feature_id AND t.cut_no = b.bin
"""


BEST_CATEGORICAL_SPLIT_SQL = "WITH" + _BINNED_CTE + """,
stats AS (
  SELECT b.feature_id, b.bin, count(*) AS n, sum(b.weight) AS w, sum(b.weight * b.label) AS wy,
         sum(b.weight * b.label * b.label) AS wyy
  FROM binned b JOIN feature_catalog f ON f.feature_id = b.feature_id
  WHERE f.kind = 'categorical'
  GROUP BY b.feature_id, b.bin
  HAVING sum(b.weight) > 0
),
running AS (
  SELECT feature_id, bin, row_number() OVER by_mean AS pos,
         sum(n) OVER upto AS nl, sum(w) OVER upto AS wl, sum(wy) OVER upto AS wyl, sum(wyy) OVER upto AS wyyl,
         list(bin) OVER upto AS lefts,
         sum(n) OVER whole AS tn, sum(w) OVER whole AS tw, sum(wy) OVER whole AS twy, sum(wyy) OVER whole AS twyy
  FROM stats
  WINDOW by_mean AS (PARTITION BY feature_id ORDER BY wy / w, bin),
         upto AS (PARTITION BY feature_id ORDER BY wy / w, bin ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW),
         whole AS (PARTITION BY feature_id)
),
sides AS (SELECT *, tw - wl AS wr, twy - wyl AS wyr, twyy - wyyl AS wyyr, tn - nl AS nr FROM running),
scored AS (
  SELECT *,
         (CASE WHEN tw > 0 THEN twyy / tw - (twy / tw) * (twy / tw) ELSE 0 END)
         - (wl * (CASE WHEN wl > 0 THEN wyyl / wl - (wyl / wl) * (wyl / wl) ELSE 0 END)
            + wr * (CASE WHEN wr > 0 THEN wyyr / wr - (wyr / wr) * (wyr / wr) ELSE 0 END)) / tw AS gain
  FROM sides
)
SELECT feature_id::INT AS feature_id, list_sort(lefts) AS left_categories, gain, wl AS w_left, wr AS w_right
FROM scored WHERE nl >= 1 AND nr >= 1 AND gain >= 0
QUALIFY row_number() OVER (PARTITION BY feature_id ORDER BY gain DESC, pos) = 1
"""


_RULE_CELLS_CTE = _CLEAN_CTE + """,
rules AS (
  SELECT feature_id, unnest(range(trunc(lo)::BIGINT, trunc(hi)::BIGINT + 1)) AS t
  FROM feature_catalog WHERE kind IN ('integer', 'categorical')
),
cells AS (
  SELECT c.segment, c.label, c.weight, r.feature_id, r.t,
         CASE WHEN coalesce(c.val[list_position(c.idx, r.feature_id)], 0.0) >= r.t THEN 1.0 ELSE 0.0 END AS predicted
  FROM clean c CROSS JOIN rules r
)"""

THRESHOLD_RULE_LOSSES_SQL = "WITH" + _RULE_CELLS_CTE + """
SELECT feature_id::INT AS feature_id, t::DOUBLE AS threshold, count(*)::BIGINT AS n_rows, sum(weight) AS w,
       sum(CASE WHEN predicted <> label THEN weight ELSE 0.0 END) / sum(weight) AS loss
FROM cells GROUP BY feature_id, t
"""

BEST_RULE_BY_SEGMENT_SQL = "WITH" + _RULE_CELLS_CTE + """,
losses AS (
  SELECT segment, feature_id, t, count(*) AS n_rows,
         sum(CASE WHEN predicted <> label THEN weight ELSE 0.0 END) / sum(weight) AS loss
  FROM cells GROUP BY segment, feature_id, t
)
SELECT segment, feature_id::INT AS feature_id, t::DOUBLE AS threshold, n_rows::BIGINT AS n_rows, loss
FROM losses
QUALIFY row_number() OVER (PARTITION BY segment ORDER BY round(loss, 12), feature_id, t) = 1
"""


BEST_SUBSET_SPLIT_SQL = "WITH" + _BINNED_CTE + """,
features AS (SELECT feature_id, arity FROM feature_catalog WHERE kind = 'categorical' AND arity <= 12),
stats AS (
  SELECT b.feature_id, b.bin, count(*) AS n, sum(b.weight) AS w, sum(b.weight * b.label) AS wy,
         sum(b.weight * b.label * b.label) AS wyy
  FROM binned b JOIN features f ON f.feature_id = b.feature_id
  GROUP BY b.feature_id, b.bin
),
totals AS (SELECT feature_id, sum(n) AS tn, sum(w) AS tw, sum(wy) AS twy, sum(wyy) AS twyy FROM stats GROUP BY feature_id),
masks AS (SELECT feature_id, arity, unnest(range(1, (2 ** (arity - 1))::BIGINT)) AS mask FROM features),
lefts AS (
  SELECT m.feature_id, m.arity, m.mask, coalesce(sum(s.n), 0) AS nl, coalesce(sum(s.w), 0.0) AS wl,
         coalesce(sum(s.wy), 0.0) AS wyl, coalesce(sum(s.wyy), 0.0) AS wyyl
  FROM masks m LEFT JOIN stats s
    ON s.feature_id = m.feature_id AND s.bin >= 0 AND s.bin < m.arity - 1 AND (m.mask >> s.bin) & 1 = 1
  GROUP BY m.feature_id, m.arity, m.mask
),
sides AS (
  SELECT l.*, t.tn, t.tw, t.twy, t.twyy, t.tw - l.wl AS wr, t.twy - l.wyl AS wyr, t.twyy - l.wyyl AS wyyr,
         t.tn - l.nl AS nr
  FROM lefts l JOIN totals t ON t.feature_id = l.feature_id
),
scored AS (
  SELECT *,
         (CASE WHEN tw > 0 THEN twyy / tw - (twy / tw) * (twy / tw) ELSE 0 END)
         - (wl * (CASE WHEN wl > 0 THEN wyyl / wl - (wyl / wl) * (wyl / wl) ELSE 0 END)
            + wr * (CASE WHEN wr > 0 THEN wyyr / wr - (wyr / wr) * (wyr / wr) ELSE 0 END)) / tw AS gain
  FROM sides
)
SELECT feature_id::INT AS feature_id,
       list_transform(list_filter(range(0, arity - 1), lambda c: (mask >> c) & 1 = 1), lambda c: c::INT)
         AS left_categories,
       gain
FROM scored WHERE nl >= 1 AND nr >= 1 AND gain >= 0
QUALIFY row_number() OVER (PARTITION BY feature_id ORDER BY round(gain, 12) DESC, mask) = 1
"""
