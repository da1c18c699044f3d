"""Jobs over search spaces and candidate points."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from confsearch.functions import rng
from confsearch.operators import acquisition_scores as acq
from confsearch.operators import candidates as cand
from confsearch.operators import history as hist
from confsearch.operators import neighbours as nb
from confsearch.operators import points
from confsearch.operators.space import space_arrays, valid_spaces, validate_space
from confsearch.sources.tables import Tables


def validate_search_space(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every (study, dim) marked valid or with the first rule it breaks."""
    t = Tables(spark, data_dir)
    return validate_space(t.space_dims, t.studies)


def _grid_spaces(t: Tables) -> DataFrame:
    grid_studies = t.studies.where(F.col("recipe") == "grid").select("study_id")
    return valid_spaces(t.space_dims, t.studies).join(grid_studies, "study_id")


def grid_candidates(spark: SparkSession, data_dir: str, levels: int = cand.DEFAULT_LEVELS) -> DataFrame:
    """Full grid of every grid study, dim 0 varying slowest."""
    return cand.grid_candidates(_grid_spaces(Tables(spark, data_dir)), levels)


def grid_next_page(spark: SparkSession, data_dir: str, page: int = 8, levels: int = cand.DEFAULT_LEVELS) -> DataFrame:
    """Next page of unevaluated grid points per grid study, or 'exhausted'."""
    t = Tables(spark, data_dir)
    return cand.grid_next_page(_grid_spaces(t), t.trials, page, levels)


def random_candidates(spark: SparkSession, data_dir: str, n: int = 1000) -> DataFrame:
    """n keyed uniform points per study with a valid space."""
    t = Tables(spark, data_dir)
    return cand.random_points(valid_spaces(t.space_dims, t.studies), t.studies, n)


def mixed_random_candidates(spark: SparkSession, data_dir: str, n: int = 1000) -> DataFrame:
    """n keyed random points per study, category ids in categorical and binary dims."""
    t = Tables(spark, data_dir)
    return cand.random_points(valid_spaces(t.space_dims, t.studies), t.studies, n, mixed=True, tag="mixed")


def sobol_candidates(spark: SparkSession, data_dir: str, n: int = 1000) -> DataFrame:
    """First n Sobol points per study in its dimension count."""
    t = Tables(spark, data_dir)
    return cand.sobol_points(valid_spaces(t.space_dims, t.studies), n)


def params_from_unit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Native setting values of every usable pool point, one row per dim."""
    t = Tables(spark, data_dir)
    pool = points.usable_pool(t.cand_pool, valid_spaces(t.space_dims, t.studies))
    return points.native_values(pool).select("candidate_id", "study_id", "dim", "name", "num", "flag", "text")


def category_argmax(spark: SparkSession, data_dir: str) -> DataFrame:
    """Category decoded from the one-hot block of each categorical coordinate of the pool."""
    t = Tables(spark, data_dir)
    return points.category_argmax(points.usable_pool(t.cand_pool, valid_spaces(t.space_dims, t.studies)))


def feedback_projection(spark: SparkSession, data_dir: str) -> DataFrame:
    """History points as a surrogate sees them."""
    t = Tables(spark, data_dir)
    return points.feedback_projection(hist.study_history(t.trials, t.space_dims), space_arrays(t.space_dims))


def _incumbents(t: Tables) -> DataFrame:
    best = hist.best_per_study(hist.study_history(t.trials, t.space_dims)).select("study_id", "u")
    keyed = t.studies.select("study_id", rng.seed_of(F.col("rng_key")).alias("seed"))
    return best.join(space_arrays(t.space_dims), "study_id").join(keyed, "study_id")


def continuous_neighbours(spark: SparkSession, data_dir: str) -> DataFrame:
    """Random neighbours of each incumbent along every continuous dim."""
    out = nb.continuous_neighbours(_incumbents(Tables(spark, data_dir)))
    return out.select("study_id", "dim", "draw", "u")


def integer_neighbours(spark: SparkSession, data_dir: str) -> DataFrame:
    """One-step neighbours of each incumbent along every integer dim."""
    out = nb.integer_neighbours(_incumbents(Tables(spark, data_dir)))
    return out.select("study_id", "dim", F.col("step").cast("int"), "u")


def categorical_neighbours(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every other category of each incumbent's categorical and binary dims."""
    out = nb.categorical_neighbours(_incumbents(Tables(spark, data_dir)))
    return out.select("study_id", "dim", F.col("category").cast("int"), "u")


def incumbent_spray(spark: SparkSession, data_dir: str, m: int = 10) -> DataFrame:
    """m points scattered tightly round each incumbent."""
    out = nb.spray(_incumbents(Tables(spark, data_dir)), m)
    return out.select("study_id", F.col("spray_no").cast("int"), "u")


def interleave_suggestions(spark: SparkSession, data_dir: str, n: int = 10) -> DataFrame:
    """Model suggestions in even slots, random points in odd slots (and after the model list)."""
    t = Tables(spark, data_dir)
    spaces = valid_spaces(t.space_dims, t.studies)
    history = hist.study_history(t.trials, t.space_dims)
    model = acq.candidate_ei_topk(acq.candidate_ei(history, t.cand_pool), t.studies)
    return interleave(model, cand.random_points(spaces, t.studies, n), n)


def interleave(model: DataFrame, random_pts: DataFrame, n: int) -> DataFrame:
    """Slots 0..n-1 per study of ``random_pts``: even slot s takes model rank s/2 + 1 while the
    model list lasts; every other slot takes the next unused random point."""
    m_count = model.groupBy("study_id").agg(F.count(F.lit(1)).alias("_m"))
    slots = (random_pts.select("study_id").distinct().join(m_count, "study_id", "left")
             .withColumn("_m", F.coalesce("_m", F.lit(0)))
             .withColumn("slot", F.explode(F.sequence(F.lit(0), F.lit(n - 1)))))
    is_model = (F.col("slot") % 2 == 0) & (F.floor(F.col("slot") / 2) < F.col("_m"))
    slots = (slots.withColumn("source", F.when(is_model, F.lit("model")).otherwise(F.lit("random")))
             .withColumn("_rank", (F.floor(F.col("slot") / 2) + 1).cast("int"))
             .withColumn("_point", (F.col("slot") - F.least(F.ceil(F.col("slot") / 2), F.col("_m"))).cast("bigint")))
    from_model = (slots.where(F.col("source") == "model")
                  .join(model.select("study_id", F.col("rank").alias("_rank"), "u"), ["study_id", "_rank"]))
    from_random = (slots.where(F.col("source") == "random")
                   .join(random_pts.select("study_id", F.col("point_no").alias("_point"), "u"), ["study_id", "_point"]))
    cols = ["study_id", F.col("slot").cast("int").alias("slot"), "source", "u"]
    return from_model.select(*cols).unionByName(from_random.select(*cols))


# --- reference SQL (DuckDB) -------------------------------------------------------------

VALIDATE_SEARCH_SPACE_SQL = """
WITH rows AS (SELECT DISTINCT study_id, dim, name, kind, scale, lo, hi, n, vals, cond_dim, cond_min FROM space_dims),
k AS (
  SELECT r.*, count(*) OVER (PARTITION BY study_id, dim) AS copies,
         lower(regexp_replace(name, '^\\s+|\\s+$', '', 'g')) AS name_norm,
         list(dim) OVER (PARTITION BY study_id) AS all_dims,
         study_id IN (SELECT study_id FROM studies) AS known
  FROM rows r
),
one AS (
  SELECT * FROM k QUALIFY row_number() OVER (PARTITION BY study_id, dim ORDER BY name_norm, kind, scale, lo, hi, n) = 1
),
named AS (SELECT *, count(*) OVER (PARTITION BY study_id, name_norm) AS same_name FROM one)
SELECT study_id, dim, name_norm, kind, problem IS NULL AS valid, problem FROM (
  SELECT *, CASE
    WHEN copies > 1 THEN 'conflict'
    WHEN NOT known THEN 'unknown_study'
    WHEN kind IN ('continuous', 'integer') AND (lo IS NULL OR hi IS NULL) THEN 'missing_range'
    WHEN hi < lo THEN 'inverted_range'
    WHEN scale = 'log' AND lo <= 0 THEN 'log_nonpositive'
    WHEN kind IN ('integer', 'binary', 'categorical') AND (n IS NULL OR n < 1) THEN 'bad_count'
    WHEN kind = 'categorical' AND coalesce(len(vals), -1) <> n THEN 'bad_values'
    WHEN cond_dim IS NOT NULL AND NOT (cond_dim < dim AND list_contains(all_dims, cond_dim)) THEN 'bad_condition'
    WHEN same_name > 1 THEN 'duplicate_name'
  END AS problem FROM named)
"""


PARAMS_FROM_UNIT_SQL = """
WITH checks AS (""" + VALIDATE_SEARCH_SPACE_SQL + """),
good AS (SELECT study_id, count(*) AS d FROM checks GROUP BY study_id HAVING bool_and(valid)),
dims AS (
  SELECT DISTINCT s.study_id, s.dim, c.name_norm AS name, s.kind, s.scale, s.lo, s.hi, s.n, s.vals
  FROM space_dims s JOIN checks c ON c.study_id = s.study_id AND c.dim = s.dim
),
pool AS (
  SELECT DISTINCT p.candidate_id, p.study_id, p.u
  FROM cand_pool p JOIN good g ON g.study_id = p.study_id
  WHERE p.u IS NOT NULL AND len(p.u) = g.d
    AND list_bool_and(list_transform(p.u, lambda x: x IS NOT NULL AND isfinite(x) AND x >= 0 AND x <= 1))
),
points AS (
  SELECT p.candidate_id, p.study_id, d.dim, d.name, d.kind, d.scale, d.lo, d.hi, d.n, d.vals,
         p.u[d.dim + 1] AS x
  FROM pool p JOIN dims d ON d.study_id = p.study_id
)
SELECT candidate_id, study_id, dim::INT AS dim, name,
       CASE WHEN kind = 'continuous' AND scale = 'log'
              THEN pow(10, (log10(hi) - log10(lo)) * x + log10(lo))
            WHEN kind = 'continuous' THEN lo + (hi - lo) * x
            WHEN kind = 'integer' THEN lo + floor(x / (1.0 / n + 1e-8))
       END AS num,
       CASE WHEN kind = 'binary' THEN x >= 0.5 END AS flag,
       CASE WHEN kind = 'categorical' THEN vals[least(floor(x * n)::INT, n - 1) + 1] END AS text
FROM points
"""


GRID_CANDIDATES_SQL = """
WITH checks AS (""" + VALIDATE_SEARCH_SPACE_SQL + """),
good AS (SELECT study_id FROM checks GROUP BY study_id HAVING bool_and(valid)),
grid_studies AS (SELECT DISTINCT study_id FROM studies WHERE recipe = 'grid' AND study_id IN (SELECT study_id FROM good)),
dims AS (
  SELECT DISTINCT study_id, dim, kind, n FROM space_dims WHERE study_id IN (SELECT study_id FROM grid_studies)
),
counted AS (
  SELECT *, CASE kind WHEN 'continuous' THEN 5 WHEN 'integer' THEN least(n, 5) WHEN 'binary' THEN 2
                      WHEN 'categorical' THEN n END AS m
  FROM dims
),
strided AS (
  SELECT *, coalesce(product(m) OVER (PARTITION BY study_id ORDER BY dim DESC
                                      ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING), 1)::BIGINT AS stride
  FROM counted
),
totals AS (SELECT study_id, product(m)::BIGINT AS total FROM counted GROUP BY study_id),
indices AS (SELECT study_id, unnest(range(total)) AS grid_index FROM totals),
coords AS (
  SELECT i.study_id, i.grid_index, s.dim, s.kind, s.m, (i.grid_index // s.stride) % s.m AS k
  FROM indices i JOIN strided s ON s.study_id = i.study_id
)
SELECT study_id, grid_index::BIGINT AS grid_index,
       list(CASE WHEN kind = 'binary' THEN 0.25 + 0.5 * k
                 WHEN kind = 'categorical' THEN (k + 0.5) / m
                 WHEN m = 1 THEN 0.5
                 ELSE k / (m - 1) END::DOUBLE ORDER BY dim) AS u
FROM coords GROUP BY study_id, grid_index
"""


GRID_NEXT_PAGE_SQL = """
WITH grid AS (""" + GRID_CANDIDATES_SQL + """),
sizes AS (SELECT study_id, count(*) AS n FROM grid GROUP BY study_id),
evaluated AS (
  SELECT g.study_id, count(DISTINCT g.u) AS done
  FROM grid g JOIN (SELECT DISTINCT study_id, u FROM trials) t ON t.study_id = g.study_id AND t.u = g.u
  GROUP BY g.study_id
),
state AS (
  SELECT s.study_id, s.n, coalesce(e.done, 0) AS done FROM sizes s LEFT JOIN evaluated e ON e.study_id = s.study_id
)
SELECT g.study_id, g.grid_index, g.u, 'next' AS status
FROM grid g JOIN state s ON s.study_id = g.study_id
WHERE g.grid_index >= s.done AND g.grid_index < s.done + 8
UNION ALL
SELECT study_id, NULL::BIGINT, NULL::DOUBLE[], 'exhausted' FROM state WHERE done >= n
"""
