"""Acquisition scores of pool candidates from the losses observed at each point.

The per-point statistics are a keyed aggregation of the history (combined map side) joined
to the pool on (study, point); per-study top-k runs in two salted rounds.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from confsearch.functions import rng
from confsearch.functions.acquisition import expected_improvement, upper_confidence
from confsearch.operators.neighbours import categorical_neighbours, integer_neighbours
from confsearch.operators.ordering import top_k_per_group

TOP_K = 10


def point_statistics(history: DataFrame, cand_pool: DataFrame) -> DataFrame:
    """``study_id, candidate_id, u, n, mu, var`` for pool points seen in the history."""
    per_point = history.groupBy("study_id", "u").agg(F.count(F.lit(1)).alias("n"), F.avg("loss").alias("mu"),
                                                     F.var_pop("loss").alias("var"))
    pool = cand_pool.dropDuplicates(["candidate_id"]).where(F.col("u").isNotNull()).select("study_id", "candidate_id", "u")
    return pool.join(per_point, ["study_id", "u"]).withColumn("var", F.coalesce("var", F.lit(0.0)))


def candidate_ei(history: DataFrame, cand_pool: DataFrame) -> DataFrame:
    """EI of every observed pool point against the study's best loss."""
    best = history.groupBy("study_id").agg(F.min("loss").alias("best"))
    stats = point_statistics(history, cand_pool).join(best, "study_id")
    return stats.select("study_id", "candidate_id", "u", "n", "mu", "var",
                        expected_improvement(F.col("mu"), F.col("var"), F.col("best")).alias("ei"))


def candidate_ei_topk(scores: DataFrame, studies: DataFrame, k: int = TOP_K) -> DataFrame:
    """The k highest-EI candidates per study; ties broken by a keyed hash (reproducible)."""
    keyed = scores.join(studies.select("study_id", rng.seed_of(F.col("rng_key")).alias("seed")), "study_id")
    keyed = keyed.withColumn("_tie", rng.uniform(F.col("seed"), F.lit("tie"), F.col("candidate_id")))
    top = top_k_per_group(keyed, ["study_id"], [F.col("ei").desc(), F.col("_tie"), F.col("candidate_id")], k,
                          salt_key=F.col("candidate_id"))
    return top.select("study_id", "rank", "candidate_id", "u", "ei")


def ucb(history: DataFrame, cand_pool: DataFrame, lam: float | None = 1.0, seed: int = 0) -> DataFrame:
    """-mu + lambda * var per observed pool point.  ``lam=None`` draws lambda ~ Exp(1) once
    from ``seed`` (a single keyed draw, reported in the output)."""
    lam_col = F.lit(float(lam)) if lam is not None else rng.exponential(F.lit(seed), F.lit("ucb"))
    stats = point_statistics(history, cand_pool).withColumn("lambda", lam_col)
    return stats.select("study_id", "candidate_id", "lambda",
                        upper_confidence(F.col("mu"), F.col("var"), F.col("lambda")).alias("score"))


def best_neighbours(starts: DataFrame, spaces: DataFrame, scores: DataFrame) -> DataFrame:
    """Per start: its integer and categorical neighbours with the largest EI (ties kept);
    a neighbour not in the pool scores 0.  ``improves`` when that EI beats the start's."""
    pts = starts.select("study_id", F.col("rank").alias("start_rank"), "u", F.col("ei").alias("start_ei")).join(spaces, "study_id")
    moves = (integer_neighbours(pts).select("study_id", "start_rank", "start_ei", "u")
             .unionByName(categorical_neighbours(pts).select("study_id", "start_rank", "start_ei", "u")))
    point_ei = scores.groupBy("study_id", "u").agg(F.max("ei").alias("ei"))
    scored = (moves.join(point_ei, ["study_id", "u"], "left").withColumn("ei", F.coalesce("ei", F.lit(0.0))))
    top = F.max("ei").over(Window.partitionBy("study_id", "start_rank"))
    return (scored.withColumn("_top", top).where(F.col("ei") == F.col("_top")).dropDuplicates(["study_id", "start_rank", "u"])
            .select("study_id", "start_rank", "u", "ei", (F.col("ei") > F.col("start_ei")).alias("improves")))
