"""Point projections: native setting values for the model, and the coordinates a surrogate
trains on.  Inputs carry their study's space as ``dims`` (see ``space_arrays``)."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from confsearch.functions.transforms import (INACTIVE_VALUE, argmax_position, binary_value, category_index,
                                             category_value, integer_value, linear_value, log_value)


def in_unit_cube(u: Column, d: Column) -> Column:
    """u has d coordinates, all finite and inside [0,1]."""
    return u.isNotNull() & (F.size(u) == d) & F.forall(u, lambda x: x.isNotNull() & (x >= 0.0) & (x <= 1.0))


def usable_pool(cand_pool: DataFrame, spaces: DataFrame) -> DataFrame:
    """One row per pool candidate whose point fits its (valid) study space, with ``dims``."""
    pool = cand_pool.dropDuplicates(["candidate_id"]).select("candidate_id", "study_id", "u")
    return pool.join(spaces, "study_id").where(in_unit_cube(F.col("u"), F.col("d")))


def native_values(points: DataFrame) -> DataFrame:
    """One row per (point, dim): ``name, num, flag, text`` by the dim's kind and scale."""
    rows = points.select("*", F.explode("dims").alias("_d"))
    d = F.col("_d")
    x = F.element_at("u", d["dim"] + 1)
    kind, scale = d["kind"], d["scale"]
    num = (F.when(kind == "integer", integer_value(x, d["lo"], d["n"]))
           .when((kind == "continuous") & (scale == "log"), log_value(x, d["lo"], d["hi"]))
           .when(kind == "continuous", linear_value(x, d["lo"], d["hi"])))
    flag = F.when(kind == "binary", binary_value(x))
    text = F.when(kind == "categorical", category_value(x, d["n"], d["vals"]))
    return rows.select(*[c for c in points.columns if c not in ("dims", "d", "u")],
                       d["dim"].alias("dim"), d["name"].alias("name"), num.alias("num"), flag.alias("flag"),
                       text.alias("text"))


def active_flags(u: Column, dims: Column) -> Column:
    """Per dim, whether it is switched on: its condition dim is on and u[cond_dim] >= cond_min.
    Built in dim order with ``aggregate`` so a chain of conditions resolves in one pass."""
    return F.aggregate(
        dims, F.array().cast("array<boolean>"),
        lambda acc, d: F.concat(acc, F.array(
            d["cond_dim"].isNull()
            | (F.coalesce(F.element_at(acc, (d["cond_dim"] + 1).cast("int")), F.lit(False))
               & (F.element_at(u, (d["cond_dim"] + 1).cast("int")) >= d["cond_min"])))))


def surrogate_coordinates(u: Column, dims: Column) -> Column:
    """What a surrogate sees: inactive dims at 0.5, categorical and binary dims as category ids."""
    active = active_flags(u, dims)
    return F.transform(dims, lambda d, j: F.when(~F.element_at(active, j + 1), F.lit(INACTIVE_VALUE))
                       .when(d["kind"].isin("categorical", "binary"),
                             category_index(F.element_at(u, j + 1), d["n"]).cast("double"))
                       .otherwise(F.element_at(u, j + 1)))


def with_binary_ids(u: Column, dims: Column) -> Column:
    """Points that hold category ids, with ids 0 and 1 in binary dims too."""
    return F.transform(dims, lambda d, j: F.when(d["kind"] == "binary", category_index(F.element_at(u, j + 1), F.lit(2)).cast("double"))
                       .otherwise(F.element_at(u, j + 1)))


def feedback_projection(history: DataFrame, spaces: DataFrame) -> DataFrame:
    """``study_id, position, x, loss`` for every history entry."""
    return (history.join(spaces, "study_id")
            .select("study_id", "position", surrogate_coordinates(F.col("u"), F.col("dims")).alias("x"), "loss"))


def relaxed_one_hot(x: Column, n: Column) -> Column:
    """A continuous one-hot block for a category coordinate: closeness of x * n to each
    category centre, 1 at the centre and falling off linearly.

    Closeness is rounded to 12 decimals, so that both neighbours of a border get the same."""
    return F.transform(F.sequence(F.lit(0), n - 1),
                       lambda k: F.round(F.greatest(F.lit(0.0), F.lit(1.0) - F.abs(x * n - (k + F.lit(0.5)))), 12))


def category_argmax(points: DataFrame) -> DataFrame:
    """Per point and categorical dim: decode its one-hot block to the category with the
    largest value (last on ties) and that category's name."""
    rows = points.select("*", F.explode("dims").alias("_d")).where(F.col("_d.kind") == "categorical")
    block = relaxed_one_hot(F.element_at("u", F.col("_d.dim") + 1), F.col("_d.n"))
    pos = argmax_position(block)
    return rows.select("candidate_id", "study_id", F.col("_d.dim").alias("dim"), block.alias("block"),
                       pos.alias("category"), F.element_at(F.col("_d.vals"), pos + 1).alias("value"))
