"""Jobs that score trials and candidates: validation metrics and acquisition values."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from confsearch.operators import acquisition_scores as acq
from confsearch.operators import history as hist
from confsearch.operators import metrics
from confsearch.operators.space import space_arrays
from confsearch.sources.tables import Tables


def trial_accuracy_loss(spark: SparkSession, data_dir: str) -> DataFrame:
    """Validation accuracy and 1 - accuracy per scored trial."""
    return metrics.trial_accuracy(Tables(spark, data_dir).predictions)


def trial_metric_losses(spark: SparkSession, data_dir: str) -> DataFrame:
    """Accuracy, log loss, mse, rmse and mae per scored trial, with the loss each implies."""
    return metrics.trial_metrics(Tables(spark, data_dir).predictions)


def reported_vs_scored_loss(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reported trial losses against losses recomputed from scored rows."""
    t = Tables(spark, data_dir)
    return metrics.reported_vs_scored(t.predictions, t.trials, t.studies)


def _history(t: Tables) -> DataFrame:
    return hist.study_history(t.trials, t.space_dims)


def candidate_ei_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """EI of pool points from the mean and variance of the losses seen at each point."""
    t = Tables(spark, data_dir)
    return acq.candidate_ei(_history(t), t.cand_pool).select("study_id", "candidate_id", "n", "mu", "var", "ei")


def candidate_ei_topk(spark: SparkSession, data_dir: str, k: int = acq.TOP_K) -> DataFrame:
    """The k highest-EI pool points per study."""
    t = Tables(spark, data_dir)
    return acq.candidate_ei_topk(acq.candidate_ei(_history(t), t.cand_pool), t.studies, k)


def ucb_scores(spark: SparkSession, data_dir: str, lam: float | None = 1.0, seed: int = 0) -> DataFrame:
    """-mu + lambda * var per observed pool point."""
    t = Tables(spark, data_dir)
    return acq.ucb(_history(t), t.cand_pool, lam, seed)


def best_neighbour_by_ei(spark: SparkSession, data_dir: str) -> DataFrame:
    """Best-scoring integer and categorical neighbours of each top-EI start."""
    t = Tables(spark, data_dir)
    scores = acq.candidate_ei(_history(t), t.cand_pool)
    starts = acq.candidate_ei_topk(scores, t.studies)
    return acq.best_neighbours(starts, space_arrays(t.space_dims), scores)


# --- reference SQL (DuckDB) -------------------------------------------------------------

_USABLE_PREDICTIONS = "(SELECT DISTINCT * FROM predictions) WHERE label IS NOT NULL AND prediction IS NOT NULL"

TRIAL_ACCURACY_LOSS_SQL = f"""
SELECT trial_id, count(*) AS n_rows, count(*) FILTER (WHERE prediction = label) AS correct,
       count(*) FILTER (WHERE prediction = label) / count(*) AS accuracy,
       1 - count(*) FILTER (WHERE prediction = label) / count(*) AS loss
FROM {_USABLE_PREDICTIONS} GROUP BY trial_id
"""

_METRICS_CTE = f"""
m AS (
  SELECT trial_id, count(*) AS n, count(*) FILTER (WHERE prediction = label) AS correct,
         count(probability) AS np,
         sum(-(label * ln(greatest(least(probability, 1.0::DOUBLE - 1e-15::DOUBLE), 1e-15::DOUBLE))
               + (1 - label) * ln(1 - greatest(least(probability, 1.0::DOUBLE - 1e-15::DOUBLE), 1e-15::DOUBLE))))
           FILTER (WHERE probability IS NOT NULL) AS ll,
         sum((probability - label) ^ 2) AS se, sum(abs(probability - label)) AS ae
  FROM {_USABLE_PREDICTIONS} GROUP BY trial_id
),
tm AS (
  SELECT trial_id, 'accuracy' AS metric, correct / n AS value, n AS n_rows FROM m
  UNION ALL SELECT trial_id, 'logloss', ll / np, np FROM m
  UNION ALL SELECT trial_id, 'mse', se / np, np FROM m
  UNION ALL SELECT trial_id, 'rmse', sqrt(se / np), np FROM m
  UNION ALL SELECT trial_id, 'mae', ae / np, np FROM m
)"""

TRIAL_METRIC_LOSSES_SQL = "WITH" + _METRICS_CTE + """
SELECT trial_id, metric, value, CASE WHEN metric = 'accuracy' THEN 1 - value ELSE value END AS loss, n_rows
FROM tm WHERE n_rows > 0
"""
