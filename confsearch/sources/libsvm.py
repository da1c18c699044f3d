"""Parse libsvm-style text lines (``LABEL IDX:VAL ...``) into labelled sparse rows.

Parsing is native string and array expressions; bad lines go to a quarantine with a reason.
Rerunning an ingest over files already loaded adds nothing twice.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from confsearch.storage import exists

from confsearch.sources.examples import N_FEATURES

# Label spellings accepted for the positive and the negative class.
POSITIVE_LABELS = ["+1", "1", "1.0"]
NEGATIVE_LABELS = ["-1", "0"]

_NUMBER = r"[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?"


def _index_pattern(n_features: int) -> str:
    alternatives = "|".join(str(i) for i in range(1, n_features + 1))
    return rf"^0*({alternatives}):"


def parse_lines(raw_lines: DataFrame, n_features: int = N_FEATURES) -> DataFrame:
    """Every distinct (file_name, line_no) with its parse: label, idx, val and a ``reason``
    (null for good lines, ``'empty'`` for lines with nothing to parse)."""
    lines = raw_lines.dropDuplicates(["file_name", "line_no"])
    body = F.regexp_replace(F.col("line"), r"\r$", "")
    body = F.substring_index(body, "#", 1)
    body = F.regexp_replace(body, r"^[ \t]+|[ \t]+$", "")
    tokens = F.split(body, r"[ \t]+")
    feats = F.slice(tokens, 2, F.greatest(F.size(tokens) - 1, F.lit(0)))
    token_ok = rf"^[0-9]+:{_NUMBER}$"
    parsed = (lines
              .withColumn("_body", body)
              .withColumn("_label_tok", F.element_at(tokens, 1))
              .withColumn("_feats", feats)
              .withColumn("_values", F.transform("_feats", lambda t: F.substring_index(t, ":", -1).try_cast("double")))
              .withColumn("idx", F.transform("_feats", lambda t: F.substring_index(t, ":", 1).try_cast("int")))
              .withColumn("label", F.when(F.col("_label_tok").isin(POSITIVE_LABELS), F.lit(1.0))
                          .when(F.col("_label_tok").isin(NEGATIVE_LABELS), F.lit(0.0))))
    index_ok = _index_pattern(n_features)
    reason = (F.when(F.col("_body") == "", F.lit("empty"))
              .when(F.col("label").isNull(), F.lit("bad_label"))
              .when(~F.forall("_feats", lambda t: t.rlike(token_ok)),
                    F.lit("bad_token"))
              .when(~F.forall("_feats", lambda t: t.rlike(index_ok)), F.lit("index_out_of_range"))
              .when(~F.forall("_values", lambda v: v.isNotNull() & (F.abs(v) < F.lit(float("inf")))),
                    F.lit("non_finite_value"))
              .when((F.array_sort("idx") != F.col("idx")) | (F.size(F.array_distinct("idx")) != F.size("idx")),
                    F.lit("not_ascending")))
    return (parsed.withColumn("reason", reason)
            .withColumn("val", F.col("_values"))
            .drop("_body", "_label_tok", "_feats", "_values"))


def load_libsvm_lines(raw_lines: DataFrame, n_features: int = N_FEATURES) -> DataFrame:
    """Good lines as ``file_name, line_no, label, idx, val``; idx and val keep token order."""
    return (parse_lines(raw_lines, n_features).where(F.col("reason").isNull())
            .select("file_name", "line_no", "label", F.col("idx").cast("array<int>").alias("idx"),
                    F.col("val").cast("array<double>").alias("val")))


def bad_lines(raw_lines: DataFrame, n_features: int = N_FEATURES) -> DataFrame:
    """Quarantine: ``file_name, line_no, line, reason`` for lines that do not parse."""
    return (parse_lines(raw_lines, n_features)
            .where(F.col("reason").isNotNull() & (F.col("reason") != "empty"))
            .select("file_name", "line_no", "line", "reason"))


def ingest_libsvm(spark: SparkSession, raw_lines: DataFrame, labelled_path: str, quarantine_path: str,
                  n_features: int = N_FEATURES) -> DataFrame:
    """Append newly parsed lines to the labelled table and bad ones to the quarantine.

    Lines whose (file_name, line_no) is already in the target are skipped (a left anti join
    on the key), so rerunning on the same files adds nothing twice.  Returns the labelled table.
    """
    parts = ((load_libsvm_lines(raw_lines, n_features), labelled_path), (bad_lines(raw_lines, n_features), quarantine_path))
    for rows, path in parts:
        if exists(spark, path):
            rows = rows.join(spark.read.parquet(path).select("file_name", "line_no"), ["file_name", "line_no"], "left_anti")
        rows.write.mode("append").parquet(path)
    return spark.read.parquet(labelled_path)
