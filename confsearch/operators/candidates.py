"""Candidate generation: grids, uniform and mixed random points, and Sobol sequences.

Candidates are born as DataFrames, one row per point with ``u array<double>`` in [0,1]^d.
Points are functions of (study, point number, dim) -- grid arithmetic, keyed hashes or
Gray-code XORs -- so generation is spread over tasks and needs no driver-side matrix.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from confsearch.functions import rng
from confsearch.functions.transforms import category_index
from confsearch.operators.ordering import explode_range

DEFAULT_LEVELS = 5


def _levels(dim: Column, levels: int) -> Column:
    """Grid levels of one dimension, ascending."""
    n = dim["n"]
    m = F.least(n, F.lit(levels))
    cont = F.transform(F.sequence(F.lit(0), F.lit(levels - 1)), lambda k: k / F.lit(float(levels - 1)))
    integer = F.when(m == 1, F.array(F.lit(0.5))).otherwise(
        F.transform(F.sequence(F.lit(0), m - 1), lambda k: k / (m - 1).cast("double")))
    binary = F.array(F.lit(0.25), F.lit(0.75))
    categ = F.transform(F.sequence(F.lit(0), n - 1), lambda c: (c + F.lit(0.5)) / n.cast("double"))
    return (F.when(dim["kind"] == "continuous", cont)
            .when(dim["kind"] == "integer", integer)
            .when(dim["kind"] == "binary", binary)
            .otherwise(categ))


def grid_plan(spaces: DataFrame, levels: int = DEFAULT_LEVELS) -> DataFrame:
    """Per study: level arrays, their sizes, mixed-radix strides and the grid size.

    Dim 0 varies slowest, so stride_j is the product of the sizes of later dims.
    """
    plan = (spaces.withColumn("levels", F.transform("dims", lambda d: _levels(d, levels)))
            .withColumn("sizes", F.transform("levels", lambda a: F.size(a).cast("bigint"))))
    plan = plan.withColumn("strides", F.transform(
        "sizes", lambda _s, j: F.aggregate(F.slice("sizes", j + 2, F.col("d")), F.lit(1).cast("bigint"),
                                            lambda acc, x: acc * x)))
    return plan.withColumn("grid_size", F.aggregate("sizes", F.lit(1).cast("bigint"), lambda acc, x: acc * x))


def grid_point(index: Column) -> Column:
    """The u of grid index ``index`` (needs the columns of :func:`grid_plan`)."""
    return F.transform("levels", lambda lv, j: F.element_at(
        lv, (F.pmod(F.floor(index / F.element_at("strides", j + 1)), F.element_at("sizes", j + 1)) + 1).cast("int")))


def grid_index_of(u: Column) -> Column:
    """Grid index of a point, or null when it is not exactly a grid point."""
    pos = F.transform("levels", lambda lv, j: F.array_position(lv, F.element_at(u, j + 1)))
    ok = (F.size(u) == F.col("d")) & F.forall(pos, lambda p: p > 0)
    idx = F.aggregate(F.sequence(F.lit(1), F.col("d")), F.lit(0).cast("bigint"),
                      lambda acc, j: acc + (F.element_at(pos, j) - 1) * F.element_at("strides", j))
    return F.when(ok, idx)


def grid_candidates(spaces: DataFrame, levels: int = DEFAULT_LEVELS) -> DataFrame:
    """The full grid of each study: ``study_id, grid_index, u`` (dim 0 slowest)."""
    plan = grid_plan(spaces, levels)
    rows = explode_range(plan, F.col("grid_size"), "grid_index")
    return rows.select("study_id", "grid_index", grid_point(F.col("grid_index")).alias("u"))


def grid_next_page(spaces: DataFrame, trials: DataFrame, page: int = 8, levels: int = DEFAULT_LEVELS) -> DataFrame:
    """The next ``page`` grid points after the ones a study has evaluated, or 'exhausted'.

    Evaluated grid points are recognised arithmetically (each coordinate must equal a level),
    so the grid itself is never materialised.
    """
    plan = grid_plan(spaces, levels)
    done = (trials.select("study_id", "u").join(plan, "study_id")
            .where(grid_index_of(F.col("u")).isNotNull())
            .groupBy("study_id").agg(F.count_distinct("u").alias("done")))
    state = plan.join(done, "study_id", "left").withColumn("done", F.coalesce("done", F.lit(0)).cast("bigint"))
    nxt = (state.where(F.col("done") < F.col("grid_size"))
           .withColumn("grid_index", F.explode(F.sequence(
               F.col("done"), F.least(F.col("done") + F.lit(page), F.col("grid_size")) - F.lit(1))))
           .select("study_id", "grid_index", grid_point(F.col("grid_index")).alias("u"), F.lit("next").alias("status")))
    ended = (state.where(F.col("done") >= F.col("grid_size"))
             .select("study_id", F.lit(None).cast("bigint").alias("grid_index"),
                     F.lit(None).cast("array<double>").alias("u"), F.lit("exhausted").alias("status")))
    return nxt.unionByName(ended)


def _with_keys(spaces: DataFrame, studies: DataFrame) -> DataFrame:
    return spaces.join(studies.select("study_id", rng.seed_of(F.col("rng_key")).alias("seed")), "study_id")


def random_points(spaces: DataFrame, studies: DataFrame, n: int = 1000, mixed: bool = False,
                  tag: str = "random") -> DataFrame:
    """``study_id, point_no, u``: n keyed uniform points per study (first points stable in n).

    With ``mixed``, categorical and binary dims hold a whole category id instead.
    """
    base = _with_keys(spaces, studies)
    rows = explode_range(base, F.lit(n), "point_no")

    def value(dim, j):
        uni = rng.uniform(F.col("seed"), F.lit(tag), F.col("point_no"), j)
        if not mixed:
            return uni
        return F.when(dim["kind"].isin("categorical", "binary"),
                      F.floor(uni * dim["n"]).cast("double")).otherwise(uni)

    return rows.select("study_id", "point_no", F.transform("dims", value).alias("u"))


# Joe & Kuo (2008) Sobol direction numbers, file new-joe-kuo-6.21201, dimensions 2..21:
# (dimension, degree s, coefficient a, initial m_1..m_s).  Dimension 1 uses m = 1 throughout.
JOE_KUO_HEAD = [
    (2, 1, 0, [1]),
    (3, 2, 1, [1, 3]),
    (4, 3, 1, [1, 3, 1]),
    (5, 3, 2, [1, 1, 1]),
    (6, 4, 1, [1, 1, 3, 3]),
    (7, 4, 4, [1, 3, 5, 13]),
    (8, 5, 2, [1, 1, 5, 5, 17]),
    (9, 5, 4, [1, 1, 5, 5, 5]),
    (10, 5, 7, [1, 1, 7, 11, 19]),
    (11, 5, 11, [1, 1, 5, 1, 1]),
    (12, 5, 13, [1, 1, 1, 3, 11]),
    (13, 5, 14, [1, 3, 5, 5, 31]),
    (14, 6, 1, [1, 3, 3, 9, 7, 49]),
    (15, 6, 13, [1, 1, 1, 15, 21, 21]),
    (16, 6, 16, [1, 3, 1, 13, 27, 49]),
    (17, 6, 19, [1, 1, 1, 15, 7, 5]),
    (18, 6, 22, [1, 3, 1, 15, 13, 25]),
    (19, 6, 25, [1, 1, 5, 5, 19, 61]),
    (20, 7, 1, [1, 3, 7, 11, 23, 15, 103]),
    (21, 7, 4, [1, 3, 7, 13, 13, 15, 69]),
]
SOBOL_BITS = 30


def read_direction_file(path: str) -> list[tuple[int, int, int, list[int]]]:
    """Parse a Joe-Kuo direction-number file (header line, then ``d s a m_1 .. m_s``)."""
    rows = []
    with open(path, encoding="ascii") as fh:
        next(fh)
        for line in fh:
            parts = line.split()
            if parts:
                rows.append((int(parts[0]), int(parts[1]), int(parts[2]), [int(x) for x in parts[3:]]))
    return rows


def direction_numbers(d: int, table=None) -> list[list[int]]:
    """Direction numbers v_{k,b}, b = 1..30, for dims k = 1..d (30-bit integers)."""
    table = table or JOE_KUO_HEAD
    if d - 1 > len(table):
        raise ValueError(f"Sobol direction numbers known for {len(table) + 1} dims, {d} requested; "
                         "pass the full Joe-Kuo table via read_direction_file")
    out = [[1 << (SOBOL_BITS - b) for b in range(1, SOBOL_BITS + 1)]]
    for _, s, a, m in table[: d - 1]:
        v = [0] * (SOBOL_BITS + 1)
        for b in range(1, SOBOL_BITS + 1):
            if b <= s:
                v[b] = m[b - 1] << (SOBOL_BITS - b)
            else:
                x = v[b - s] ^ (v[b - s] >> s)
                for k in range(1, s):
                    if (a >> (s - 1 - k)) & 1:
                        x ^= v[b - k]
                v[b] = x
        out.append(v[1:])
    return out


def sobol_points(spaces: DataFrame, n: int = 1000, table=None) -> DataFrame:
    """First n Sobol points per study in its dimension count; categorical dims as ids.

    The direction numbers (d x 30 integers, fixed by d) go into the plan as a literal; each
    coordinate is an XOR fold over the set bits of the point's Gray code.
    """
    max_d = int(spaces.agg(F.max("d")).first()[0] or 0)
    if max_d == 0:
        return spaces.select("study_id", F.lit(None).cast("bigint").alias("point_no"),
                             F.lit(None).cast("array<double>").alias("u")).limit(0)
    dirs = direction_numbers(max_d, table)
    v = F.array(*[F.array(*[F.lit(x).cast("bigint") for x in row]) for row in dirs])
    rows = explode_range(spaces, F.lit(n), "point_no")
    gray = F.col("point_no").bitwiseXOR(F.shiftright(F.col("point_no"), 1))

    def coord(dim, j):
        vk = F.element_at(v, j + 1)
        bits = F.aggregate(F.sequence(F.lit(0), F.lit(SOBOL_BITS - 1)), F.lit(0).cast("bigint"),
                           lambda acc, b: acc.bitwiseXOR(
                               F.when(gray.bitwiseAND(F.pow(F.lit(2), b).cast("bigint")) != 0,
                                      F.element_at(vk, b + 1)).otherwise(F.lit(0).cast("bigint"))))
        x = bits.cast("double") / F.lit(float(1 << SOBOL_BITS))
        return F.when(dim["kind"] == "categorical", category_index(x, dim["n"]).cast("double")).otherwise(x)

    return rows.select("study_id", "point_no", F.transform("dims", coord).alias("u"))
