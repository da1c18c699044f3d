"""Study histories: the ordered list of valid evaluations a study learns from, and the
summaries read from it (incumbent, trace, progress, halving rounds, leaderboards).

A history entry is a current report (see :mod:`confsearch.sources.trial_log`) with status ok,
a finite loss, and a point of the study's dimension count inside [0,1].  Entries are numbered
by (finished_at, trial_id, round, logged_at, u).
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from confsearch.operators.ordering import number_rows, running_min, running_sums
from confsearch.operators.space import dimension_counts
from confsearch.sources.trial_log import current_trials, report_counts

HISTORY_COLUMNS = ["study_id", "position", "trial_id", "round", "u", "fraction", "loss"]


def finite(col: Column) -> Column:
    return col.isNotNull() & ~F.isnan(col) & (F.abs(col) < F.lit(float("inf")))


def history_order() -> list[Column]:
    return [F.col("finished_at").asc_nulls_last(), F.col("trial_id").asc(), F.col("round").asc(),
            F.col("logged_at").asc(), F.col("u").asc()]


def study_history(trials: DataFrame, space_dims: DataFrame, current: DataFrame | None = None) -> DataFrame:
    """Numbered history of every study.

    Columns: HISTORY_COLUMNS plus candidate_id, finished_at, logged_at.  Pass ``current`` when
    the current trial table is already at hand.
    """
    cur = current if current is not None else current_trials(trials)
    dims = dimension_counts(space_dims)
    in_cube = F.forall("u", lambda x: x.isNotNull() & (x >= 0.0) & (x <= 1.0))
    entries = (cur.where((F.col("status") == "ok") & finite(F.col("loss")))
               .join(dims, "study_id")
               .where((F.size("u") == F.col("d")) & in_cube)
               .select("study_id", "trial_id", "round", "u", "fraction", "loss", "candidate_id",
                       "finished_at", "logged_at"))
    numbered = number_rows(entries, ["study_id"], history_order())
    return numbered.select(*HISTORY_COLUMNS, "candidate_id", "finished_at", "logged_at")


def restore_history(trials: DataFrame, space_dims: DataFrame) -> DataFrame:
    """What a restarted study resumes from: its valid evaluations, in order, numbered."""
    return study_history(trials, space_dims).select(*HISTORY_COLUMNS)


def stalled_evaluations(trials: DataFrame) -> DataFrame:
    """Evaluations whose kept report is running, killed or failed: a restart runs them again."""
    cur = current_trials(trials).where(F.col("status").isin("running", "killed", "failed"))
    counts = report_counts(trials)
    return (cur.join(counts, ["trial_id", "round", "u"])
            .select("study_id", "trial_id", "round", "u", "status",
                    F.col("logged_at").alias("last_logged_at"), "reports"))


def best_per_study(history: DataFrame) -> DataFrame:
    """Smallest loss per study, ties to the earlier position; n_history counts its entries."""
    best = (history.groupBy("study_id")
            .agg(F.min_by(F.struct("position", "trial_id", "round", "u", "loss"),
                          F.struct("loss", "position")).alias("b"),
                 F.count(F.lit(1)).alias("n_history")))
    return best.select("study_id", "b.position", "b.trial_id", "b.round", "b.u", "b.loss", "n_history")


def incumbent_trace(history: DataFrame) -> DataFrame:
    """Best loss so far after every entry; ``improved`` marks entries that lowered it."""
    traced = running_min(history.select("study_id", "position", "loss"), ["study_id"], "position", "loss",
                         "best_so_far", previous="_prev_best")
    return traced.select("study_id", "position", "loss", "best_so_far",
                         (F.col("_prev_best").isNull() | (F.col("best_so_far") < F.col("_prev_best")))
                         .alias("improved"))


def study_progress(studies: DataFrame, trials: DataFrame, space_dims: DataFrame) -> DataFrame:
    """Per study: evaluations by kept status, trials used against the budget, best loss."""
    cur = current_trials(trials)
    by_status = (cur.groupBy("study_id")
                 .agg(*[F.count(F.when(F.col("status") == s, 1)).alias(f"n_{s}")
                        for s in ("ok", "failed", "killed", "running")],
                      F.count_distinct("trial_id").alias("trials_used"),
                      F.max("logged_at").alias("last_logged_at")))
    best = study_history(trials, space_dims, current=cur).groupBy("study_id").agg(F.min("loss").alias("best_loss"))
    out = (studies.select("study_id", "recipe", "budget")
           .join(by_status, "study_id", "left").join(best, "study_id", "left"))
    zero = F.lit(0).cast("bigint")
    return out.select(
        "study_id", "recipe", "budget",
        F.coalesce("trials_used", zero).alias("trials_used"),
        *[F.coalesce(f"n_{s}", zero).alias(f"n_{s}") for s in ("ok", "failed", "killed", "running")],
        "best_loss",
        (F.coalesce("trials_used", zero) >= F.col("budget")).alias("exhausted"),
        "last_logged_at")


def round_times(trials: DataFrame) -> DataFrame:
    """Per (study, trial, round): points, evaluation and suggestion time, elapsed wall time."""
    cur = current_trials(trials)
    micros = F.unix_micros(F.max("finished_at")) - F.unix_micros(F.min("started_at"))
    return (cur.groupBy("study_id", "trial_id", "round")
            .agg(F.count(F.lit(1)).alias("points"),
                 F.sum("wall_ms").alias("sum_wall_ms"),
                 F.max("wall_ms").alias("max_wall_ms"),
                 F.sum("suggest_ms").alias("sum_suggest_ms"),
                 F.when(F.count(F.when(F.col("finished_at").isNull(), 1)) == 0,
                        F.floor(micros / F.lit(1000))).cast("bigint").alias("elapsed_ms")))


def trial_cost(trials: DataFrame) -> DataFrame:
    """Data use per study in full-data-equivalent fits, and total evaluation hours."""
    cur = current_trials(trials).where(F.col("status").isin("ok", "failed", "killed"))
    return (cur.groupBy("study_id")
            .agg(F.count(F.lit(1)).alias("evaluations"),
                 F.sum("fraction").alias("fit_equivalents"),
                 (F.sum(F.coalesce("wall_ms", F.lit(0))) / F.lit(3_600_000.0)).alias("wall_hours"),
                 F.count_distinct("trial_id").alias("_trials"))
            .select("study_id", "evaluations", "fit_equivalents", "wall_hours",
                    (F.col("fit_equivalents") / F.col("_trials")).alias("per_trial")))


def recipe_leaderboard(studies: DataFrame, history: DataFrame) -> DataFrame:
    """Per (metric, recipe): studies with a history, median best loss, mean position of the
    best entry, and a rank within the metric (ties share the smaller rank).

    The exact median comes from numbering the best losses of each group (balanced for big
    groups) and averaging the one or two middle entries.
    """
    best = best_per_study(history).join(studies.select("study_id", "metric", "recipe"), "study_id")
    groups = best.groupBy("metric", "recipe").agg(F.count(F.lit(1)).alias("studies"),
                                                  F.avg("position").alias("mean_position"))
    numbered = number_rows(best.select("metric", "recipe", "loss", "study_id"), ["metric", "recipe"],
                           [F.col("loss").asc(), F.col("study_id").asc()], name="_k")
    middle = (numbered.join(groups.select("metric", "recipe", "studies"), ["metric", "recipe"])
              .where((F.col("_k") == F.floor((F.col("studies") + 1) / 2))
                     | (F.col("_k") == F.ceil((F.col("studies") + 1) / 2)))
              .groupBy("metric", "recipe").agg(F.avg("loss").alias("median_best")))
    board = groups.join(middle, ["metric", "recipe"])
    rank = F.rank().over(Window.partitionBy("metric").orderBy("median_best"))
    return board.select("metric", "recipe", "studies", "median_best", "mean_position", rank.alias("rank"))


def _ladder_rungs(studies: DataFrame, ladders: DataFrame) -> DataFrame:
    lad = ladders.dropDuplicates(["ladder", "rung"])
    return (studies.where(F.col("ladder").isNotNull()).select("study_id", "ladder")
            .join(F.broadcast(lad), "ladder"))


def halving_survivors(history: DataFrame, studies: DataFrame, ladders: DataFrame) -> DataFrame:
    """Per (trial, round) of a halving study: the k lowest losses advance, k being the width
    of the next rung; the last rung has none."""
    rungs = _ladder_rungs(studies, ladders)
    nxt = rungs.select("study_id", (F.col("rung") - 1).alias("round"), F.col("keep").alias("k"))
    entries = history.join(nxt, ["study_id", "round"])
    w = Window.partitionBy("trial_id", "round").orderBy("loss", "position")
    ranked = entries.withColumn("rank", F.row_number().over(w))
    return (ranked.where(F.col("rank") <= F.col("k"))
            .select("study_id", "trial_id", "round", F.col("rank").cast("int"), "u", "loss"))


def halving_winner(history: DataFrame, studies: DataFrame, ladders: DataFrame) -> DataFrame:
    """Per halving trial: the best entry of its last evaluated round; ``complete`` when that
    round is the ladder's last rung."""
    last_rung = (_ladder_rungs(studies, ladders).groupBy("study_id").agg(F.max("rung").alias("_last")))
    entries = history.join(last_rung, "study_id")
    last = entries.groupBy("trial_id").agg(F.max("round").alias("last_round"))
    best = (entries.join(last, "trial_id").where(F.col("round") == F.col("last_round"))
            .groupBy("study_id", "trial_id", "last_round", "_last")
            .agg(F.min_by(F.struct("u", "loss"), F.struct("loss", "position")).alias("w")))
    return best.select("study_id", "trial_id", F.col("last_round").cast("int"), "w.u", "w.loss",
                       (F.col("last_round") == F.col("_last")).alias("complete"))


def ladder_width_check(trials: DataFrame, studies: DataFrame, ladders: DataFrame) -> DataFrame:
    """Per (trial, round) of a halving study: planned width against evaluated points."""
    rungs = _ladder_rungs(studies, ladders).select("study_id", F.col("rung").alias("round"),
                                                   F.col("keep").alias("planned"), F.col("fraction").alias("_f"))
    cur = current_trials(trials).join(studies.where(F.col("ladder").isNotNull()).select("study_id"), "study_id")
    per_round = (cur.join(rungs, ["study_id", "round"], "left")
                 .groupBy("study_id", "trial_id", "round", "planned")
                 .agg(F.count_distinct("u").alias("evaluated"),
                      F.count_distinct(F.when(F.col("status") == "ok", F.col("u"))).alias("ok_count"),
                      F.coalesce(F.bool_and(F.col("fraction") == F.col("_f")), F.lit(False)).alias("fraction_ok")))
    return per_round.select("study_id", "trial_id", "round", F.col("planned").cast("int"), "evaluated",
                            "ok_count", "fraction_ok",
                            F.coalesce(F.col("evaluated") == F.col("planned"), F.lit(False)).alias("width_ok"))


TIME_LIMITS = [2 ** k for k in range(13)]  # minutes, 1 to 4096


def recipe_loss_by_time(studies: DataFrame, trials: DataFrame, space_dims: DataFrame) -> DataFrame:
    """Median over a recipe's studies of the best loss within each time limit, ranked per metric.

    A study's clock runs while it evaluates and suggests, whatever comes of it; only results on the
    full data count. Equal end times are added up first, so the running sum takes them together."""
    current = current_trials(trials)
    spent = F.coalesce("wall_ms", F.lit(0)) + F.coalesce("suggest_ms", F.lit(0))
    ends = current.where("finished_at is not null").groupBy("study_id", "finished_at").agg(F.sum(spent).alias("spent"))
    clock = running_sums(ends, ["study_id"], [F.col("finished_at")], {"clock": F.col("spent")}).select("study_id", "finished_at", "clock")
    entries = study_history(trials, space_dims, current).where("fraction = 1").select("study_id", "finished_at", "loss")
    limits = F.filter(F.array(*map(F.lit, TIME_LIMITS)), lambda m: F.col("clock") <= m * 60_000)
    best = (entries.join(clock, ["study_id", "finished_at"]).select("study_id", "loss", F.explode(limits).alias("minutes"))
            .groupBy("study_id", "minutes").agg(F.min("loss").alias("best")))
    recipes = (best.join(studies.select("study_id", "metric", "recipe"), "study_id").groupBy("metric", "recipe", "minutes")
               .agg(F.count("*").alias("studies"), F.percentile("best", F.lit(0.5)).alias("median_best")))
    rank = F.rank().over(Window.partitionBy("metric", "minutes").orderBy("median_best"))
    return recipes.withColumn("rank", rank)


def rung_rank_agreement(studies: DataFrame, history: DataFrame) -> DataFrame:
    """How often two points of a halving trial keep their order from one round to the next.

    A round has at most the width of its ladder, so the pairs of a round are few."""
    own = ["study_id", "trial_id", "round"]
    losses = history.join(studies.where("ladder is not null").select("study_id", "ladder"), "study_id").select(*own, "ladder", "u", "loss")
    before = losses.select("study_id", "trial_id", (F.col("round") + 1).alias("round"), "u", F.col("loss").alias("before"))
    both = losses.join(before, [*own, "u"])
    other = both.select(*own, F.col("u").alias("u2"), F.col("loss").alias("loss2"), F.col("before").alias("before2"))
    pairs = both.join(other, own).where("u < u2").withColumn("order", F.signum(F.col("loss") - F.col("loss2")) * F.signum(F.col("before") - F.col("before2")))
    return pairs.groupBy("ladder", "round").agg(
        F.count_distinct("study_id", "trial_id").alias("trials"), F.count("*").alias("pairs"), F.count_if(F.col("order") == 0).alias("tied"),
        (F.sum(F.col("order") + 1) / 2 / F.count("*")).alias("agreement"))
