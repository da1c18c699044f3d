"""Jobs over the trial log: the current trial table, study histories and their summaries."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from confsearch.operators import history as hist
from confsearch.operators import monitoring
from confsearch.sources import trial_log as tl
from confsearch.sources.tables import Tables
from confsearch.storage import latest, publish, work_dir


def upsert_trial_log(spark: SparkSession, data_dir: str, table_dir: str | None = None) -> DataFrame:
    """Merge the trial reports into the current trial table: one row per evaluation, latest report
    wins. The table is published in ``table_dir`` (default: a new one in the shared checkpoint folder)."""
    folder = table_dir or work_dir(spark, "current_trials")
    current, reports = latest(spark, folder), Tables(spark, data_dir).trials.select(*tl.TRIAL_COLUMNS)
    return publish(tl.current_trials(reports) if current is None else tl.merge_reports(current, reports), folder).select(*tl.TRIAL_COLUMNS)


def restore_study_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each study's ordered history of valid evaluations, as a restarted study resumes it."""
    t = Tables(spark, data_dir)
    return hist.restore_history(t.trials, t.space_dims)


def stalled_evaluations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Evaluations a restart must run again (latest report running, killed or failed)."""
    return hist.stalled_evaluations(Tables(spark, data_dir).trials)


def best_trial_per_study(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each study's incumbent: smallest loss, first on ties."""
    t = Tables(spark, data_dir)
    return hist.best_per_study(hist.study_history(t.trials, t.space_dims))


def study_progress(spark: SparkSession, data_dir: str) -> DataFrame:
    """Evaluations by status, budget use and best loss of every study."""
    t = Tables(spark, data_dir)
    return hist.study_progress(t.studies, t.trials, t.space_dims)


def incumbent_trace(spark: SparkSession, data_dir: str) -> DataFrame:
    """Best loss so far after every history entry."""
    t = Tables(spark, data_dir)
    return hist.incumbent_trace(hist.study_history(t.trials, t.space_dims))


def round_times(spark: SparkSession, data_dir: str) -> DataFrame:
    """Evaluation, suggestion and elapsed time per study, trial and round."""
    return hist.round_times(Tables(spark, data_dir).trials)


def trial_cost_accounting(spark: SparkSession, data_dir: str) -> DataFrame:
    """Full-data-equivalent fits and evaluation hours per study."""
    return hist.trial_cost(Tables(spark, data_dir).trials)


def recipe_loss_by_time(spark: SparkSession, data_dir: str) -> DataFrame:
    """Search recipes compared by the best loss that their studies reach within given times."""
    t = Tables(spark, data_dir)
    return hist.recipe_loss_by_time(t.studies, t.trials, t.space_dims)


def rung_rank_agreement(spark: SparkSession, data_dir: str) -> DataFrame:
    """How well losses on small samples predict the order on larger ones, per ladder and round."""
    t = Tables(spark, data_dir)
    return hist.rung_rank_agreement(t.studies, hist.study_history(t.trials, t.space_dims))


def recipe_leaderboard(spark: SparkSession, data_dir: str) -> DataFrame:
    """Search recipes ranked per metric by the median best loss of their studies."""
    t = Tables(spark, data_dir)
    return hist.recipe_leaderboard(t.studies, hist.study_history(t.trials, t.space_dims))


def halving_survivors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Points of each halving round that advance to the next rung."""
    t = Tables(spark, data_dir)
    return hist.halving_survivors(hist.study_history(t.trials, t.space_dims), t.studies, t.ladders)


def halving_winner(spark: SparkSession, data_dir: str) -> DataFrame:
    """Winning point of each halving trial."""
    t = Tables(spark, data_dir)
    return hist.halving_winner(hist.study_history(t.trials, t.space_dims), t.studies, t.ladders)


def ladder_width_check(spark: SparkSession, data_dir: str) -> DataFrame:
    """Evaluated points per halving round against the ladder's planned width."""
    t = Tables(spark, data_dir)
    return hist.ladder_width_check(t.trials, t.studies, t.ladders)


def late_reports_by_day(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reports and late reports per study and arrival day."""
    return monitoring.late_reports_by_day(Tables(spark, data_dir).trials)


def worker_failure_rates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Workers by share of failed or killed evaluations, with their commonest error."""
    return monitoring.worker_failure_rates(Tables(spark, data_dir).trials)


def approx_loss_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per-study loss quartiles and 90th percentile of the history."""
    t = Tables(spark, data_dir)
    return monitoring.approx_loss_quantiles(hist.study_history(t.trials, t.space_dims))


def approx_distinct_points(spark: SparkSession, data_dir: str) -> DataFrame:
    """Distinct evaluated points per study (sketch, exact when small)."""
    return monitoring.approx_distinct_points(Tables(spark, data_dir).trials)


# --- reference SQL (DuckDB) -------------------------------------------------------------

CURRENT_CTE = """
cur AS (
  SELECT * FROM trials
  QUALIFY row_number() OVER (
    PARTITION BY trial_id, round, u
    ORDER BY logged_at DESC,
             CASE status WHEN 'ok' THEN 3 WHEN 'failed' THEN 2 WHEN 'killed' THEN 1 WHEN 'running' THEN 0 ELSE -1 END DESC,
             CASE WHEN loss IS NULL OR isnan(loss) THEN 1 ELSE 0 END, loss,
             CASE WHEN metric_value IS NULL OR isnan(metric_value) THEN 1 ELSE 0 END, metric_value, candidate_id,
             wall_ms, suggest_ms, worker COLLATE "C", message COLLATE "C", finished_at, started_at) = 1
)"""

HISTORY_CTE = CURRENT_CTE + """,
dims AS (SELECT study_id, count(DISTINCT dim) AS d FROM space_dims GROUP BY study_id),
hist AS (
  SELECT c.*, row_number() OVER (PARTITION BY c.study_id
                                 ORDER BY finished_at NULLS LAST, trial_id, round, logged_at, u) AS position
  FROM cur c JOIN dims USING (study_id)
  WHERE status = 'ok' AND loss IS NOT NULL AND NOT isnan(loss) AND NOT isinf(loss)
    AND len(u) = d AND len(list_filter(u, lambda x: x IS NULL OR isnan(x) OR x < 0 OR x > 1)) = 0
)"""

UPSERT_TRIAL_LOG_SQL = "WITH" + CURRENT_CTE + """
SELECT study_id, trial_id, round, candidate_id, u, fraction, status, loss, metric_value, wall_ms, suggest_ms,
       started_at, finished_at, logged_at, worker, message FROM cur
"""

RESTORE_STUDY_HISTORY_SQL = "WITH" + HISTORY_CTE + """
SELECT study_id, position, trial_id, round, u, fraction, loss FROM hist
"""

STALLED_EVALUATIONS_SQL = "WITH" + CURRENT_CTE + """,
reports AS (SELECT trial_id, round, u, count(*) AS reports FROM (SELECT DISTINCT * FROM trials) GROUP BY ALL)
SELECT c.study_id, c.trial_id, c.round, c.u, c.status, c.logged_at AS last_logged_at, r.reports
FROM cur c JOIN reports r ON c.trial_id = r.trial_id AND c.round = r.round AND c.u = r.u
WHERE c.status IN ('running', 'killed', 'failed')
"""

BEST_TRIAL_PER_STUDY_SQL = "WITH" + HISTORY_CTE + """
SELECT study_id, position, trial_id, round, u, loss, n_history FROM (
  SELECT *, count(*) OVER (PARTITION BY study_id) AS n_history,
         row_number() OVER (PARTITION BY study_id ORDER BY loss, position) AS k FROM hist)
WHERE k = 1
"""

INCUMBENT_TRACE_SQL = "WITH" + HISTORY_CTE + """
SELECT study_id, position, loss, best_so_far,
       coalesce(best_so_far < lag(best_so_far) OVER (PARTITION BY study_id ORDER BY position), true) AS improved
FROM (SELECT *, min(loss) OVER (PARTITION BY study_id ORDER BY position
                                ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS best_so_far FROM hist)
"""

STUDY_PROGRESS_SQL = "WITH" + HISTORY_CTE + """,
st AS (
  SELECT study_id, count(*) FILTER (WHERE status = 'ok') AS n_ok, count(*) FILTER (WHERE status = 'failed') AS n_failed,
         count(*) FILTER (WHERE status = 'killed') AS n_killed, count(*) FILTER (WHERE status = 'running') AS n_running,
         count(DISTINCT trial_id) AS trials_used, max(logged_at) AS last_logged_at
  FROM cur GROUP BY study_id
),
b AS (SELECT study_id, min(loss) AS best_loss FROM hist GROUP BY study_id)
SELECT s.study_id, s.recipe, s.budget, coalesce(st.trials_used, 0) AS trials_used,
       coalesce(n_ok, 0) AS n_ok, coalesce(n_failed, 0) AS n_failed, coalesce(n_killed, 0) AS n_killed,
       coalesce(n_running, 0) AS n_running, b.best_loss, coalesce(st.trials_used, 0) >= s.budget AS exhausted,
       st.last_logged_at
FROM studies s LEFT JOIN st USING (study_id) LEFT JOIN b USING (study_id)
"""

ROUND_TIMES_SQL = "WITH" + CURRENT_CTE + """
SELECT study_id, trial_id, round, count(*) AS points, sum(wall_ms)::BIGINT AS sum_wall_ms, max(wall_ms) AS max_wall_ms,
       sum(suggest_ms)::BIGINT AS sum_suggest_ms,
       CASE WHEN count(*) FILTER (WHERE finished_at IS NULL) = 0
            THEN floor((epoch_us(max(finished_at)) - epoch_us(min(started_at))) / 1000)::BIGINT END AS elapsed_ms
FROM cur GROUP BY study_id, trial_id, round
"""

TRIAL_COST_ACCOUNTING_SQL = "WITH" + CURRENT_CTE + """
SELECT study_id, count(*) AS evaluations, sum(fraction) AS fit_equivalents,
       sum(coalesce(wall_ms, 0)) / 3600000.0 AS wall_hours, sum(fraction) / count(DISTINCT trial_id) AS per_trial
FROM cur WHERE status IN ('ok', 'failed', 'killed') GROUP BY study_id
"""

RECIPE_LEADERBOARD_SQL = "WITH" + HISTORY_CTE + """,
best AS (
  SELECT study_id, loss, position FROM (
    SELECT *, row_number() OVER (PARTITION BY study_id ORDER BY loss, position) AS k FROM hist) WHERE k = 1
),
g AS (
  SELECT s.metric, s.recipe, count(*) AS studies, median(b.loss) AS median_best, avg(b.position) AS mean_position
  FROM best b JOIN studies s USING (study_id) GROUP BY s.metric, s.recipe
)
SELECT metric, recipe, studies, median_best, mean_position,
       rank() OVER (PARTITION BY metric ORDER BY median_best)::INT AS rank
FROM g
"""

HALVING_SURVIVORS_SQL = "WITH" + HISTORY_CTE + """,
nxt AS (
  SELECT s.study_id, l.rung - 1 AS round, l.keep AS k
  FROM studies s JOIN (SELECT DISTINCT ladder, rung, keep FROM ladders) l ON s.ladder = l.ladder
)
SELECT study_id, trial_id, round, rank::INT AS rank, u, loss FROM (
  SELECT h.*, n.k, row_number() OVER (PARTITION BY h.trial_id, h.round ORDER BY h.loss, h.position) AS rank
  FROM hist h JOIN nxt n ON h.study_id = n.study_id AND h.round = n.round)
WHERE rank <= k
"""

HALVING_WINNER_SQL = "WITH" + HISTORY_CTE + """,
last_rung AS (
  SELECT s.study_id, max(l.rung) AS last_rung FROM studies s JOIN ladders l ON s.ladder = l.ladder GROUP BY s.study_id
),
e AS (
  SELECT h.*, lr.last_rung, max(h.round) OVER (PARTITION BY h.trial_id) AS last_round
  FROM hist h JOIN last_rung lr USING (study_id)
)
SELECT study_id, trial_id, last_round::INT AS last_round, u, loss, last_round = last_rung AS complete FROM (
  SELECT *, row_number() OVER (PARTITION BY trial_id ORDER BY loss, position) AS k FROM e WHERE round = last_round)
WHERE k = 1
"""

LADDER_WIDTH_CHECK_SQL = "WITH" + CURRENT_CTE + """,
r AS (SELECT s.study_id, l.rung, l.keep, l.fraction FROM studies s JOIN (SELECT DISTINCT * FROM ladders) l ON s.ladder = l.ladder)
SELECT c.study_id, c.trial_id, c.round, r.keep::INT AS planned, count(DISTINCT c.u) AS evaluated,
       count(DISTINCT c.u) FILTER (WHERE c.status = 'ok') AS ok_count,
       coalesce(bool_and(c.fraction = r.fraction), false) AS fraction_ok,
       coalesce(count(DISTINCT c.u) = r.keep, false) AS width_ok
FROM cur c JOIN studies s ON c.study_id = s.study_id AND s.ladder IS NOT NULL
LEFT JOIN r ON c.study_id = r.study_id AND c.round = r.rung
GROUP BY c.study_id, c.trial_id, c.round, r.keep
"""

LATE_REPORTS_BY_DAY_SQL = """
SELECT study_id, CAST(timezone('UTC', logged_at) AS DATE) AS day, count(*) AS reports,
       count(*) FILTER (WHERE epoch_us(logged_at) - epoch_us(finished_at) > 3600000000) AS late,
       floor(max(epoch_us(logged_at) - epoch_us(finished_at)) / 1000000)::BIGINT AS max_delay_s
FROM (SELECT DISTINCT * FROM trials) GROUP BY ALL
"""

WORKER_FAILURE_RATES_SQL = """
WITH r AS (SELECT DISTINCT * FROM trials),
w AS (SELECT worker, count(*) AS reports, count(*) FILTER (WHERE status IN ('failed', 'killed')) AS failed
      FROM r GROUP BY worker),
e AS (
  SELECT worker, regexp_replace(regexp_replace(split_part(message, chr(10), 1), '^\\s+|\\s+$', '', 'g'), '[0-9]', '#', 'g') AS err,
         count(*) AS c
  FROM r WHERE status IN ('failed', 'killed') AND message IS NOT NULL GROUP BY ALL
),
top AS (SELECT worker, err FROM (SELECT *, row_number() OVER (PARTITION BY worker ORDER BY c DESC, err COLLATE "C") AS k FROM e) WHERE k = 1)
SELECT w.worker, w.reports, w.failed, w.failed / w.reports AS fail_rate, top.err AS top_error
FROM w LEFT JOIN top ON w.worker = top.worker
"""

APPROX_DISTINCT_POINTS_SQL = """
SELECT study_id, count(DISTINCT u) AS distinct_points FROM trials GROUP BY study_id
"""

RECIPE_LOSS_BY_TIME_SQL = "WITH" + HISTORY_CTE + """,
entry AS (
  SELECT h.study_id, h.loss, (SELECT sum(coalesce(c.wall_ms, 0) + coalesce(c.suggest_ms, 0)) FROM cur c
                              WHERE c.study_id = h.study_id AND c.finished_at <= h.finished_at) AS clock
  FROM hist h WHERE fraction = 1 AND finished_at IS NOT NULL),
best AS (
  SELECT study_id, m.minutes, min(loss) AS best
  FROM entry JOIN (SELECT (2 ** k)::INT AS minutes FROM range(13) r(k)) m ON clock <= m.minutes * 60000
  GROUP BY ALL),
recipes AS (
  SELECT metric, recipe, minutes, count(*) AS studies, median(best) AS median_best
  FROM best JOIN studies USING (study_id) GROUP BY ALL)
SELECT *, rank() OVER (PARTITION BY metric, minutes ORDER BY median_best)::INT AS rank FROM recipes
"""

RUNG_RANK_AGREEMENT_SQL = "WITH" + HISTORY_CTE + """,
both_rounds AS (
  SELECT s.ladder, b.study_id, b.trial_id, b.round, b.u, a.loss AS before, b.loss AS now
  FROM hist a JOIN hist b ON a.study_id = b.study_id AND a.trial_id = b.trial_id AND a.round + 1 = b.round AND a.u = b.u
  JOIN studies s ON s.study_id = b.study_id WHERE s.ladder IS NOT NULL),
pairs AS (
  SELECT p.ladder, p.round, p.study_id, p.trial_id, p.before = q.before OR p.now = q.now AS tied,
         (p.before < q.before) = (p.now < q.now) AS agrees
  FROM both_rounds p JOIN both_rounds q ON p.study_id = q.study_id AND p.trial_id = q.trial_id AND p.round = q.round AND p.u < q.u)
SELECT ladder, round, count(DISTINCT (study_id, trial_id)) AS trials, count(*) AS pairs, count(*) FILTER (WHERE tied) AS tied,
       (count(*) FILTER (WHERE agrees AND NOT tied) + count(*) FILTER (WHERE tied) / 2) / count(*) AS agreement
FROM pairs GROUP BY ALL
"""
