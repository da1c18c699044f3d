"""Operational summaries of the trial log and the labelled data."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from confsearch.sources.trial_log import TRIAL_COLUMNS

LATE_AFTER_SECONDS = 3600  # a report logged more than an hour after its evaluation ended is late
EXACT_DISTINCT_BELOW = 1000  # distinct counts below this are exact
DISTINCT_RSD = 0.01  # relative standard deviation of the distinct-count sketch


def late_reports_by_day(trials: DataFrame) -> DataFrame:
    """Per (study, UTC arrival day): reports, late reports and the largest delay in seconds."""
    rows = trials.select(*TRIAL_COLUMNS).dropDuplicates()
    delay_us = F.unix_micros("logged_at") - F.unix_micros("finished_at")
    return (rows.withColumn("day", F.to_date("logged_at"))
            .groupBy("study_id", "day")
            .agg(F.count(F.lit(1)).alias("reports"),
                 F.count(F.when(delay_us > F.lit(LATE_AFTER_SECONDS * 1_000_000), 1)).alias("late"),
                 F.floor(F.max(delay_us) / F.lit(1_000_000)).cast("bigint").alias("max_delay_s")))


def error_signature(message):
    """First line of an error message, trimmed, digits replaced by '#'."""
    first = F.element_at(F.split(message, "\n"), 1)
    return F.regexp_replace(F.regexp_replace(first, r"^\s+|\s+$", ""), "[0-9]", "#")


def worker_failure_rates(trials: DataFrame) -> DataFrame:
    """Per worker: reports, failed or killed reports, their share, and the commonest error."""
    rows = trials.select(*TRIAL_COLUMNS).dropDuplicates()
    failed = F.col("status").isin("failed", "killed")
    per_worker = rows.groupBy("worker").agg(F.count(F.lit(1)).alias("reports"),
                                            F.count(F.when(failed, 1)).alias("failed"))
    errors = (rows.where(failed & F.col("message").isNotNull())
              .select("worker", error_signature(F.col("message")).alias("err"))
              .groupBy("worker", "err").agg(F.count(F.lit(1)).alias("c"))
              .groupBy("worker").agg(F.min_by("err", F.struct(-F.col("c"), F.col("err"))).alias("top_error")))
    return (per_worker.join(errors, "worker", "left")
            .select("worker", "reports", "failed", (F.col("failed") / F.col("reports")).alias("fail_rate"),
                    "top_error"))


def approx_distinct_points(trials: DataFrame) -> DataFrame:
    """Distinct evaluated points per study: a sketch, made exact where the count is small.

    One pass gives HyperLogLog estimates; studies whose estimate is near or below the exact
    threshold are counted exactly from (study, point) pairs of those studies only.
    """
    pts = trials.select("study_id", F.xxhash64("u").alias("h"), "u")
    est = pts.groupBy("study_id").agg(F.approx_count_distinct("h", DISTINCT_RSD).alias("est"))
    small = est.where(F.col("est") < F.lit(int(EXACT_DISTINCT_BELOW * 1.2))).select("study_id")
    exact = (pts.join(small, "study_id").select("study_id", "u").distinct()
             .groupBy("study_id").agg(F.count(F.lit(1)).alias("exact")))
    return (est.join(exact, "study_id", "left")
            .select("study_id", F.coalesce("exact", "est").cast("bigint").alias("distinct_points")))


def approx_loss_quantiles(history: DataFrame, quantiles=(0.25, 0.5, 0.75, 0.9),
                          small: int = 100, accuracy: int = 10_000) -> DataFrame:
    """Per study and q: a history loss at rank q.

    Studies with fewer than ``small`` entries get the exact lower quantile (the smallest loss
    whose share of losses <= it reaches q); larger ones a mergeable quantile sketch with rank
    error about 1/accuracy.
    """
    qs = [float(q) for q in quantiles]
    agg = history.groupBy("study_id").agg(
        F.count(F.lit(1)).alias("n"),
        F.percentile_approx("loss", F.array(*[F.lit(q) for q in qs]), accuracy).alias("approx"))
    big = agg.where(F.col("n") >= small).select(
        "study_id", F.posexplode(F.arrays_zip(F.array(*[F.lit(q) for q in qs]).alias("q"),
                                              F.col("approx").alias("v"))).alias("_i", "qv"))
    big = big.select("study_id", F.col("qv.q").alias("q"), F.col("qv.v").alias("value"))
    few = (history.join(agg.where(F.col("n") < small).select("study_id", "n"), "study_id")
           .groupBy("study_id", "n").agg(F.array_sort(F.collect_list("loss")).alias("sorted")))
    exact = (few.select("study_id", "n", "sorted", F.explode(F.array(*[F.lit(q) for q in qs])).alias("q"))
             .select("study_id", "q",
                     F.element_at("sorted", F.greatest(F.ceil(F.col("q") * F.col("n") - F.lit(1e-9)), F.lit(1))
                                  .cast("int")).alias("value")))
    return big.unionByName(exact)


def segment_profile(clean: DataFrame, studies: DataFrame) -> DataFrame:
    """Per segment of the cleaned rows: size, positive rate, mean target, total weight and the
    number of studies tuning on it (a null segment is its own group)."""
    prof = clean.groupBy("segment").agg(
        F.count(F.lit(1)).alias("n_rows"),
        F.avg(F.when(F.col("label") == 1.0, 1.0).otherwise(0.0)).alias("positive_rate"),
        F.avg("target").alias("target_mean"),
        F.sum("weight").alias("total_weight"))
    per = (studies.where(F.col("segment").isNotNull())
           .groupBy("segment").agg(F.count(F.lit(1)).alias("studies")))
    return (prof.join(per, "segment", "left")
            .select("segment", "n_rows", "positive_rate", "target_mean", "total_weight",
                    F.coalesce("studies", F.lit(0)).cast("bigint").alias("studies")))
