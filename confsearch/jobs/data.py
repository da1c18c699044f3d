"""Jobs over the labelled data: ingest, clean, shape, split and sample."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from confsearch.operators import monitoring, sampling
from confsearch.sources import examples as ex
from confsearch.sources import libsvm
from confsearch.sources.tables import Tables
from confsearch.storage import work_dir


def load_libsvm_lines(spark: SparkSession, data_dir: str, tables_dir: str | None = None) -> DataFrame:
    """Parse the incoming libsvm text lines and append them to the labelled table, bad ones to the
    quarantine; both lie in ``tables_dir`` (default: a new folder in the shared checkpoint folder)."""
    folder = tables_dir or work_dir(spark, "libsvm")
    return libsvm.ingest_libsvm(spark, Tables(spark, data_dir).raw_lines, f"{folder}/labelled", f"{folder}/quarantine")


def clean_examples(spark: SparkSession, data_dir: str, tables_dir: str | None = None) -> DataFrame:
    """Current valid labelled row per record, sparse vector sorted by index. The table and a
    quarantine of invalid records are published in ``tables_dir`` (default: as above)."""
    folder = tables_dir or work_dir(spark, "examples")
    return ex.write_clean_examples(Tables(spark, data_dir).examples, f"{folder}/clean", f"{folder}/quarantine")


def assemble_dense_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cleaned rows as dense feature arrays in catalog order."""
    t = Tables(spark, data_dir)
    return ex.assemble_dense(ex.clean_examples(t.examples), ex.catalog_width(t.feature_catalog))


def train_validation_split(spark: SparkSession, data_dir: str, key: int = sampling.DEFAULT_SPLIT_KEY) -> DataFrame:
    """80/20 fold of every cleaned row, a pure function of row_id and key."""
    return sampling.split_folds(ex.clean_examples(Tables(spark, data_dir).examples), key)


def sample_ladder(spark: SparkSession, data_dir: str, ladder: str = "bgh",
                  key: int = sampling.DEFAULT_SPLIT_KEY) -> DataFrame:
    """First rung of every training row on a nested halving ladder."""
    t = Tables(spark, data_dir)
    return sampling.sample_ladder(ex.clean_examples(t.examples), t.ladders, ladder, key)


def row_sample_at_fraction(spark: SparkSession, data_dir: str, fraction: float = 0.25,
                           key: int = sampling.DEFAULT_SPLIT_KEY) -> DataFrame:
    """Reproducible sample of the cleaned rows at a fraction."""
    return sampling.sample_rows(ex.clean_examples(Tables(spark, data_dir).examples), fraction, key)


def segment_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Size, label rate, target mean and weight per data segment, with the studies on it."""
    t = Tables(spark, data_dir)
    return monitoring.segment_profile(ex.clean_examples(t.examples), t.studies)


_CLEAN_CTE = """
latest AS (
  SELECT * FROM (SELECT DISTINCT * FROM examples)
  QUALIFY row_number() OVER (PARTITION BY row_id ORDER BY loaded_at DESC) = 1
),
clean AS (
  SELECT row_id, segment, label, target,
         list_transform(list_sort(list_zip(idx, val)), lambda p: p[1]) AS idx,
         list_transform(list_sort(list_zip(idx, val)), lambda p: p[2]) AS val,
         coalesce(weight, 1.0) AS weight, loaded_at
  FROM latest
  WHERE label IS NOT NULL AND len(idx) = len(val)
    AND len(list_filter(val, lambda x: x IS NULL OR isnan(x) OR isinf(x))) = 0
    AND len(list_filter(idx, lambda i: i IS NULL OR i < 1 OR i > 40)) = 0
    AND len(list_distinct(idx)) = len(idx)
)"""

CLEAN_EXAMPLES_SQL = "WITH" + _CLEAN_CTE + """
SELECT row_id, segment, label, target, idx, val, weight, loaded_at FROM clean
"""

ASSEMBLE_DENSE_FEATURES_SQL = "WITH" + _CLEAN_CTE + """
SELECT row_id, label, weight,
       list_transform(range(1, 41), lambda j: coalesce(val[list_position(idx, j::INT)], 0.0)) AS features
FROM clean
"""

SEGMENT_PROFILE_SQL = "WITH" + _CLEAN_CTE + """,
prof AS (
  SELECT segment, count(*) AS n_rows, avg(CASE WHEN label = 1 THEN 1.0 ELSE 0.0 END) AS positive_rate,
         avg(target) AS target_mean, sum(weight) AS total_weight
  FROM clean GROUP BY segment
),
per AS (SELECT segment, count(*) AS c FROM studies WHERE segment IS NOT NULL GROUP BY segment)
SELECT p.segment, p.n_rows, p.positive_rate, p.target_mean, p.total_weight, coalesce(per.c, 0)::BIGINT AS studies
FROM prof p LEFT JOIN per ON p.segment = per.segment
"""
