"""Search spaces: validation of ``space_dims`` rows and per-study space descriptions.

A dimension row is ``(study_id, dim, name, kind, scale, lo, hi, n, vals, cond_dim, cond_min)``;
kinds are continuous, integer, binary and categorical.  A study's points live in [0,1]^d with
d its number of dimensions.  Space tables are small per study (a handful of rows), so windows
partitioned by study are cheap here.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

DIM_COLUMNS = ["study_id", "dim", "name", "kind", "scale", "lo", "hi", "n", "vals", "cond_dim", "cond_min"]


def normalise_name(col):
    """Setting name trimmed of white space and lower-cased."""
    return F.lower(F.regexp_replace(col, r"^\s+|\s+$", ""))


def validate_space(space_dims: DataFrame, studies: DataFrame) -> DataFrame:
    """One row per (study_id, dim): ``name_norm, kind, valid, problem``.

    Rules, first broken wins: conflict (two different rows for the key), unknown_study,
    missing_range, inverted_range, log_nonpositive, bad_count, bad_values, bad_condition,
    duplicate_name.
    """
    rows = space_dims.select(*DIM_COLUMNS).dropDuplicates()
    per_key = Window.partitionBy("study_id", "dim")
    per_study = Window.partitionBy("study_id")
    known = studies.select("study_id").distinct().withColumn("_known", F.lit(True))
    d = (rows.withColumn("_copies", F.count(F.lit(1)).over(per_key))
         .withColumn("name_norm", normalise_name(F.col("name")))
         .withColumn("_dims", F.collect_set("dim").over(per_study))
         .join(known, "study_id", "left"))
    # Two different rows per key collapse into one output row.
    d = (d.groupBy("study_id", "dim")
         .agg(F.min_by(F.struct(*[c for c in d.columns if c not in ("study_id", "dim")]),
                       F.struct("name_norm", "kind", "scale", "lo", "hi", "n")).alias("r"))
         .select("study_id", "dim", "r.*"))
    name_count = F.count(F.lit(1)).over(Window.partitionBy("study_id", "name_norm"))
    d = d.withColumn("_same_name", name_count)
    kind, lo, hi, n = F.col("kind"), F.col("lo"), F.col("hi"), F.col("n")
    counted = kind.isin("integer", "binary", "categorical")
    problem = (F.when(F.col("_copies") > 1, F.lit("conflict"))
               .when(F.col("_known").isNull(), F.lit("unknown_study"))
               .when(kind.isin("continuous", "integer") & (lo.isNull() | hi.isNull()), F.lit("missing_range"))
               .when(hi < lo, F.lit("inverted_range"))
               .when((F.col("scale") == "log") & (lo <= 0), F.lit("log_nonpositive"))
               .when(counted & (n.isNull() | (n < 1)), F.lit("bad_count"))
               .when((kind == "categorical") & (F.coalesce(F.size("vals"), F.lit(-1)) != n), F.lit("bad_values"))
               .when(F.col("cond_dim").isNotNull()
                     & ~((F.col("cond_dim") < F.col("dim")) & F.array_contains("_dims", F.col("cond_dim"))),
                     F.lit("bad_condition"))
               .when(F.col("_same_name") > 1, F.lit("duplicate_name")))
    return (d.withColumn("problem", problem)
            .select("study_id", "dim", "name_norm", "kind", F.col("problem").isNull().alias("valid"), "problem"))


def dimension_counts(space_dims: DataFrame) -> DataFrame:
    """``study_id, d``: number of distinct dims per study."""
    return space_dims.groupBy("study_id").agg(F.count_distinct("dim").cast("int").alias("d"))


def space_arrays(space_dims: DataFrame) -> DataFrame:
    """Every study's space as one array ordered by dim: ``study_id, d, dims``.

    ``dims`` is ``array<struct<dim, name, kind, scale, lo, hi, n, vals, cond_dim, cond_min>>``
    with one entry per dim (of conflicting rows the smallest is kept).  A space has a handful
    of dims, so the array is small.
    """
    spec = F.struct("dim", normalise_name(F.col("name")).alias("name"), "kind", "scale", "lo", "hi", "n",
                    "vals", "cond_dim", "cond_min")
    one = (space_dims.groupBy("study_id", "dim").agg(F.min(spec).alias("s")))
    return (one.groupBy("study_id")
            .agg(F.array_sort(F.collect_list("s")).alias("dims"))
            .withColumn("d", F.size("dims").cast("int"))
            .select("study_id", "d", "dims"))


def unconditional(dims: DataFrame) -> DataFrame:
    """Search-space rows of studies in which every dimension is always active."""
    return dims.withColumns({"cond_dim": F.lit(None).cast("int"), "cond_min": F.lit(None).cast("double")})


def valid_spaces(space_dims: DataFrame, studies: DataFrame) -> DataFrame:
    """Studies whose every dimension is valid, with their space (see :func:`space_arrays`).
    Search jobs take their space from here, so a study with a broken space is never searched."""
    checks = validate_space(space_dims, studies)
    bad = checks.where(~F.col("valid")).select("study_id").distinct()
    return space_arrays(space_dims).join(bad, "study_id", "left_anti")
