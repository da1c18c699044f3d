"""Labelled rows: keep the current row per record, validate it, and shape its features.

The labelled table holds sparse rows ``(row_id, segment, label, target, idx, val, weight,
loaded_at)``.  A record may be loaded several times; the latest load is current.  All work is
one keyed aggregation (partial on the map side) and per-row array expressions.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from confsearch.storage import publish

N_FEATURES = 40  # feature ids run 1..40, as listed in feature_catalog

EXAMPLE_COLUMNS = ["row_id", "segment", "label", "target", "idx", "val", "weight", "loaded_at"]


def _finite(x: Column) -> Column:
    return x.isNotNull() & ~F.isnan(x) & (F.abs(x) < F.lit(float("inf")))


def latest_examples(examples: DataFrame) -> DataFrame:
    """One row per row_id: the load with the latest ``loaded_at``."""
    latest = (examples.groupBy("row_id")
              .agg(F.max_by(F.struct(*[c for c in EXAMPLE_COLUMNS if c != "row_id"]),
                            F.col("loaded_at")).alias("r")))
    return latest.select("row_id", "r.*")


def example_problem(n_features: int = N_FEATURES) -> Column:
    """The first rule a current row breaks, or null when it is valid."""
    idx, val = F.col("idx"), F.col("val")
    return (F.when(F.col("label").isNull(), F.lit("null_label"))
            .when(idx.isNull() | val.isNull() | (F.size(idx) != F.size(val)), F.lit("bad_vector"))
            .when(~F.forall(val, _finite), F.lit("non_finite_value"))
            .when(~F.forall(idx, lambda i: i.isNotNull() & (i >= 1) & (i <= n_features)),
                  F.lit("index_out_of_range"))
            .when(F.size(F.array_distinct(idx)) != F.size(idx), F.lit("repeated_index")))


def _sorted_vector(df: DataFrame) -> DataFrame:
    pairs = F.array_sort(F.arrays_zip(F.col("idx").alias("i"), F.col("val").alias("v")))
    return (df.withColumn("_pairs", pairs)
            .withColumn("idx", F.transform("_pairs", lambda p: p["i"]))
            .withColumn("val", F.transform("_pairs", lambda p: p["v"]))
            .drop("_pairs"))


def split_examples(examples: DataFrame, n_features: int = N_FEATURES) -> tuple[DataFrame, DataFrame]:
    """(clean, quarantine) from raw labelled rows.

    clean: the current row of every valid record, idx ascending with val moved along, null
    weight read as 1.0.  quarantine: current rows that break a rule, with ``reason``.
    """
    current = latest_examples(examples).withColumn("reason", example_problem(n_features))
    clean = (_sorted_vector(current.where(F.col("reason").isNull()))
             .withColumn("weight", F.coalesce(F.col("weight"), F.lit(1.0)))
             .select(*EXAMPLE_COLUMNS))
    quarantine = current.where(F.col("reason").isNotNull()).select(*EXAMPLE_COLUMNS, "reason")
    return clean, quarantine


def clean_examples(examples: DataFrame, n_features: int = N_FEATURES) -> DataFrame:
    """Valid current rows, one per row_id (see :func:`split_examples`)."""
    return split_examples(examples, n_features)[0]


def write_clean_examples(examples: DataFrame, clean_dir: str, quarantine_dir: str,
                         n_features: int = N_FEATURES) -> DataFrame:
    """Publish the cleaned table and the quarantine of invalid records; returns the cleaned table."""
    clean, quarantine = split_examples(examples, n_features)
    publish(quarantine, quarantine_dir)
    return publish(clean, clean_dir)


def dense_features(clean: DataFrame, n_features: int = N_FEATURES) -> Column:
    """Dense array of ``n_features`` values: entry j-1 holds feature j, 0.0 when absent."""
    return F.transform(
        F.sequence(F.lit(1), F.lit(n_features)),
        lambda j: F.when(F.array_position(F.col("idx"), j) > 0,
                         F.element_at(F.col("val"), F.array_position(F.col("idx"), j).cast("int")))
        .otherwise(F.lit(0.0)))


def catalog_width(feature_catalog: DataFrame) -> int:
    """Number of features declared by the catalog (its largest feature id); a 40-row table."""
    return int(feature_catalog.agg(F.max("feature_id")).first()[0])


def assemble_dense(clean: DataFrame, n_features: int = N_FEATURES) -> DataFrame:
    """``row_id, label, weight, features`` with a dense feature array in catalog order."""
    return clean.select("row_id", "label", "weight", dense_features(clean, n_features).alias("features"))
