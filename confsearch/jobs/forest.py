"""Random-forest surrogate jobs, and hyper-parameter importance."""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from confsearch.functions import rng
from confsearch.jobs.search_space import interleave
from confsearch.operators import candidates as cand
from confsearch.operators import forest
from confsearch.operators import history as hist
from confsearch.operators import points
from confsearch.operators.ordering import top_k_per_group
from confsearch.operators.refine import MAX_STEPS, local_search
from confsearch.operators.points import with_binary_ids
from confsearch.operators.space import space_arrays, unconditional, valid_spaces
from confsearch.sources.tables import Tables
from confsearch.storage import work_dir

FOREST_RECIPES = ("forest", "forest_bgh")
TOP_K = 10


class _Surrogates:
    """Projected histories, saved forests and pool points of the forest studies."""

    def __init__(self, spark: SparkSession, data_dir: str, model_dir: str | None = None):
        t = Tables(spark, data_dir)
        self.t, self.spaces = t, space_arrays(t.space_dims)
        self.keys = t.studies.where(F.col("recipe").isin(*FOREST_RECIPES)).select(
            "study_id", rng.seed_of(F.col("rng_key")).alias("seed"))
        projected = points.feedback_projection(hist.study_history(t.trials, t.space_dims), self.spaces)
        projected = projected.join(self.keys, "study_id").persist()
        summary = projected.groupBy("study_id", "seed").agg(F.count("*").alias("n"), F.min("loss").alias("best")).collect()
        self.best = spark.createDataFrame([(r["study_id"], r["n"], r["best"]) for r in summary], "study_id long, n_history long, best double")
        self.folder = model_dir or work_dir(spark, "forests")
        self.grown = forest.fit_forests(projected, self.spaces, {r["study_id"]: r["seed"] for r in summary}, self.folder)
        projected.unpersist()
        self.nodes = forest.saved_nodes(spark, self.folder)

    def pool(self) -> DataFrame:
        pool = points.usable_pool(self.t.cand_pool, valid_spaces(self.t.space_dims, self.t.studies))
        return self._placed(pool.join(self.keys.select("study_id"), "study_id")).select("study_id", "candidate_id", "u", "z")

    def _placed(self, df: DataFrame) -> DataFrame:
        return df.withColumn("z", forest.forest_coordinates(points.surrogate_coordinates(F.col("u"), F.col("dims")), F.col("dims")))

    def score(self, df: DataFrame, nodes: DataFrame | None = None) -> DataFrame:
        return forest.score_points(df, self.nodes if nodes is None else nodes, self.best)

    def scorer(self, moves: DataFrame) -> DataFrame:
        return self.score(self._placed(moves.join(self.spaces, "study_id")).drop("dims", "d")).withColumnRenamed("ei", "score")

    def top(self, k: int = TOP_K) -> DataFrame:
        scored = self.score(self.pool()).join(self.keys, "study_id")
        scored = scored.withColumn("_tie", rng.uniform(F.col("seed"), F.lit("tie"), F.col("candidate_id")))
        return top_k_per_group(scored, ["study_id"], [F.col("ei").desc(), F.col("_tie"), F.col("candidate_id")], k,
                               salt_key=F.col("candidate_id"))

    def climb(self, max_steps: int = MAX_STEPS) -> DataFrame:
        starts = self.top().select("study_id", F.col("rank").alias("start_id"), "u", F.col("ei").alias("score"), "seed")
        return local_search(starts, self.spaces, self.scorer, max_steps)


def forest_surrogate_fit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per forest study: history size, forest shape and feature importances."""
    s = _Surrogates(spark, data_dir)
    return forest.forest_shapes(s.nodes, s.spaces).join(s.best.select("study_id", "n_history"), "study_id").select(
        "study_id", "n_history", "num_trees", "total_nodes", "max_depth", "importances")


def forest_candidate_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Forest mean, population variance across trees and EI of every pool point."""
    s = _Surrogates(spark, data_dir)
    return s.score(s.pool()).select("study_id", "candidate_id", "mu", "var", "ei")


def forest_ei_topk(spark: SparkSession, data_dir: str, k: int = TOP_K) -> DataFrame:
    """The k pool points with the highest forest EI per study."""
    return _Surrogates(spark, data_dir).top(k).select("study_id", "rank", "candidate_id", "u", "ei")


def forest_local_search(spark: SparkSession, data_dir: str, max_steps: int = MAX_STEPS) -> DataFrame:
    """Hill-climb from each top pool point while forest EI improves."""
    out = _Surrogates(spark, data_dir).climb(max_steps)
    return out.select("study_id", F.col("start_id").cast("int").alias("start_rank"), "steps", "u",
                      F.col("score").alias("ei"), F.col("start_score").alias("start_ei"))


def forest_suggest(spark: SparkSession, data_dir: str, n: int = 10, max_steps: int = MAX_STEPS) -> DataFrame:
    """Next n points of each forest study: climbed points by EI, interleaved with random ones."""
    s = _Surrogates(spark, data_dir)
    climbed = s.climb(max_steps).dropDuplicates(["study_id", "u"])
    ranked = climbed.withColumn("rank", F.row_number().over(
        Window.partitionBy("study_id").orderBy(F.col("score").desc(), F.col("start_id"))))
    studies = s.t.studies.join(s.keys.select("study_id"), "study_id")
    randoms = cand.random_points(valid_spaces(s.t.space_dims, s.t.studies), studies, n)
    return interleave(ranked.select("study_id", "rank", "u"), randoms, n)


def forest_model_save_load(spark: SparkSession, data_dir: str, model_dir: str | None = None) -> DataFrame:
    """Save the forests of all studies in a new folder below ``model_dir`` and compare what the saved trees
    predict with what the fitted ones do, for all pool points."""
    s = _Surrogates(spark, data_dir, work_dir(spark, "forests") if model_dir is None else f"{model_dir}/{uuid.uuid4().hex}")
    pool = s.pool()
    saved = s.score(pool).select("study_id", "candidate_id", "mu")
    fitted = s.score(pool, s.grown).select("study_id", "candidate_id", F.col("mu").alias("prediction"))
    compared = saved.join(fitted, ["study_id", "candidate_id"]).groupBy("study_id").agg(
        F.count("*").alias("candidates"), F.max(F.abs(F.col("mu") - F.col("prediction"))).alias("max_abs_diff"))
    return compared.select("study_id", F.lit(f"{s.folder}/nodes").alias("path"), "candidates",
                           "max_abs_diff", (F.col("max_abs_diff") < 1e-12).alias("identical"))


def forest_local_search_exact(spark: SparkSession, data_dir: str, n: int = 1000) -> DataFrame:
    """Climb from the best of ``n`` Sobol points of each unfinished study that has a saved forest.

    The moves of continuous dims come from the table ``neighbour_draws``, so the result can be repeated."""
    t = Tables(spark, data_dir)
    dims = unconditional(t.open_dims)
    spaces = valid_spaces(dims, t.open_studies).join(t.forest_nodes.select("study_id").distinct(), "study_id")
    best = hist.study_history(t.open_trials, dims).where("fraction = 1").groupBy("study_id").agg(F.min("loss").alias("best"))
    starts = cand.sobol_points(spaces, n).join(spaces, "study_id").select("study_id", "point_no", "dims", with_binary_ids(F.col("u"), F.col("dims")).alias("x"))
    return forest.climb(starts, t.forest_nodes, best, t.neighbour_draws)


def hyperparameter_importance(spark: SparkSession, data_dir: str, bins: int = 5) -> DataFrame:
    """Share of each study's loss variance explained by each dimension (correlation ratio).

    Each dim's coordinate is cut into ``bins`` equal-width bins; importance is the between-bin
    sum of squares over the total sum of squares of the history losses.
    """
    t = Tables(spark, data_dir)
    h = hist.study_history(t.trials, t.space_dims)
    spaces = space_arrays(t.space_dims)
    per = (h.select("study_id", "loss", F.posexplode("u").alias("dim", "v"))
           .withColumn("bin", F.least(F.floor(F.col("v") * bins), F.lit(bins - 1)).cast("int")))
    total = h.groupBy("study_id").agg(F.avg("loss").alias("m"), F.count(F.lit(1)).alias("n"),
                                      F.var_pop("loss").alias("vp"))
    between = (per.groupBy("study_id", "dim", "bin").agg(F.count(F.lit(1)).alias("nb"), F.avg("loss").alias("mb"))
               .join(total, "study_id")
               .groupBy("study_id", "dim", "n", "vp").agg(F.sum(F.col("nb") * (F.col("mb") - F.col("m")) ** 2).alias("ssb")))
    imp = between.select("study_id", "dim", F.when(F.col("vp") > 0, F.col("ssb") / (F.col("vp") * F.col("n")))
                         .otherwise(F.lit(0.0)).alias("importance"))
    names = spaces.select("study_id", F.explode("dims").alias("_d")).select("study_id", F.col("_d.dim").alias("dim"),
                                                                             F.col("_d.name").alias("name"))
    rank = F.rank().over(Window.partitionBy("study_id").orderBy(F.col("importance").desc()))
    return imp.join(names, ["study_id", "dim"], "left").select("study_id", "dim", "name", "importance",
                                                               rank.cast("int").alias("rank"))
