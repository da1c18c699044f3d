"""The trial log and the current trial table derived from it.

Reports about one evaluation -- identified by ``(trial_id, round, u)`` -- arrive several times
(running, then ok; repeated deliveries; late arrivals).  The current table keeps one report per
evaluation: the latest ``logged_at``; on equal time status ok, then failed, killed, running;
then the smaller loss.  The choice is an order-independent maximum, so the result does not
depend on arrival order or batching, and merging a batch twice changes nothing.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

TRIAL_COLUMNS = ["study_id", "trial_id", "round", "candidate_id", "u", "fraction", "status", "loss",
                 "metric_value", "wall_ms", "suggest_ms", "started_at", "finished_at", "logged_at",
                 "worker", "message"]
EVALUATION_KEY = ["trial_id", "round", "u"]

# Preference among reports logged at the same instant: higher wins.
STATUS_PREFERENCE = {"ok": 3, "failed": 2, "killed": 1, "running": 0}


def status_preference(status: Column) -> Column:
    expr = F.lit(-1)
    for name, rank in STATUS_PREFERENCE.items():
        expr = F.when(status == name, F.lit(rank)).otherwise(expr)
    return expr


def report_order(cols: list[str] | None = None) -> Column:
    """Sort key of a report: the smallest key is the report that wins.

    Latest logged_at, then status (ok, failed, killed, running), then the smaller loss (NaN
    and missing last); remaining ties go to the smaller metric_value, candidate_id, wall_ms, suggest_ms, worker, message,
    finished_at and started_at (missing last), and finally to a hash of the whole row.
    """
    big = F.lit(2**62).cast("bigint")
    loss = F.col("loss")
    return F.struct(
        -F.unix_micros("logged_at"),
        -status_preference(F.col("status")),
        F.when(loss.isNull() | F.isnan(loss), F.lit(float("inf"))).otherwise(loss),
        F.when(F.col("metric_value").isNull() | F.isnan("metric_value"), F.lit(float("inf"))).otherwise(F.col("metric_value")),
        F.coalesce(F.col("candidate_id"), big),
        F.coalesce(F.col("wall_ms"), big), F.coalesce(F.col("suggest_ms"), big),
        F.coalesce(F.col("worker"), F.lit("\uffff")), F.coalesce(F.col("message"), F.lit("\uffff")),
        F.coalesce(F.unix_micros("finished_at"), big), F.coalesce(F.unix_micros("started_at"), big),
        F.xxhash64(*[F.col(c) for c in (cols or TRIAL_COLUMNS)]))


def current_trials(trials: DataFrame) -> DataFrame:
    """One row per evaluation: its winning report, columns unchanged.

    A single keyed aggregation; ``min_by`` is combined on the map side, so repeated reports
    of a hot study are reduced before the shuffle.
    """
    cols = [c for c in TRIAL_COLUMNS if c in trials.columns]
    others = [c for c in cols if c not in EVALUATION_KEY]
    won = (trials.groupBy(*EVALUATION_KEY)
           .agg(F.min_by(F.struct(*others), report_order(cols)).alias("r")))
    return won.select(*[F.col(f"r.{c}") if c in others else F.col(c) for c in cols])


def merge_reports(current: DataFrame, batch: DataFrame) -> DataFrame:
    """Merge a batch of reports into a current table; idempotent and order independent."""
    return current_trials(current.unionByName(batch, allowMissingColumns=True))


def report_counts(trials: DataFrame) -> DataFrame:
    """Distinct reports (exact repeats once) per evaluation: ``trial_id, round, u, reports``."""
    return (trials.dropDuplicates()
            .groupBy(*EVALUATION_KEY).agg(F.count(F.lit(1)).alias("reports")))
