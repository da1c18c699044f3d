"""Keyed random numbers as Column expressions.

Every draw is a pure function of its key columns (for example study key, point number and
dimension), so a recomputed task, a rerun or a different partitioning gives the same values,
and a larger request keeps the draws of a smaller one.
"""

from __future__ import annotations

import math

from pyspark.sql import Column
from pyspark.sql import functions as F

from confsearch.functions.normal import let, norm_cdf, norm_ppf

_MASK53 = (1 << 53) - 1
_TWO53 = float(1 << 53)


def _cols(keys) -> list[Column]:
    return [k if isinstance(k, Column) else F.lit(k) for k in keys]


def uniform(*keys) -> Column:
    """Uniform double in [0, 1) determined by ``keys`` (columns or literals)."""
    return (F.xxhash64(*_cols(keys)).bitwiseAND(F.lit(_MASK53)).cast("double") / F.lit(_TWO53))


def open_uniform(*keys) -> Column:
    """Uniform in (0, 1): safe to pass to logarithms and the normal quantile."""
    return (F.xxhash64(*_cols(keys)).bitwiseAND(F.lit(_MASK53)).cast("double") + F.lit(0.5)) / F.lit(_TWO53)


def normal(*keys) -> Column:
    """Standard normal draw by the inverse-CDF method on one keyed uniform."""
    return norm_ppf(open_uniform(*keys))


def truncated_normal(mean: Column, sd: float | Column, lo: float, hi: float, *keys) -> Column:
    """Normal(mean, sd) conditioned on [lo, hi], by inverting the truncated CDF.

    One uniform per draw, no rejection loop, so the cost per row is fixed.
    """
    sd_col = sd if isinstance(sd, Column) else F.lit(float(sd))
    u = open_uniform(*keys)

    def draw(m):
        a = norm_cdf((F.lit(lo) - m) / sd_col)
        b = norm_cdf((F.lit(hi) - m) / sd_col)
        return let(F.array(a, b), lambda ab: let(
            F.least(F.greatest(ab[0] + u * (ab[1] - ab[0]), F.lit(1e-300)), F.lit(1.0 - 1e-16)),
            lambda p: F.least(F.greatest(m + sd_col * norm_ppf(p), F.lit(lo)), F.lit(hi))))

    return let(mean.cast("double"), draw)


def exponential(*keys) -> Column:
    """Exponential draw with mean 1."""
    return -F.log(open_uniform(*keys))


def poisson(rate: float, *keys) -> Column:
    """Poisson(rate) draw by inverse CDF: the number of cumulative probabilities below u.

    The CDF table is a handful of literals fixed by ``rate``; the tail beyond it carries
    less than 1e-15 of the mass.
    """
    if rate <= 0:
        return F.lit(0)
    cdfs = []
    pmf = math.exp(-rate)
    cdf = 0.0
    k = 0
    while cdf < 1.0 - 1e-15 and k <= rate + 12.0 * math.sqrt(rate) + 12:
        cdf += pmf
        cdfs.append(min(cdf, 1.0))
        k += 1
        pmf *= rate / k
    table = F.array(*[F.lit(c) for c in cdfs])
    return F.size(F.filter(table, lambda c: c <= uniform(*keys))).cast("int")


def seed_of(key_col: Column) -> Column:
    """A study's random key; a missing key counts as 0."""
    return F.coalesce(key_col.cast("bigint"), F.lit(0).cast("bigint"))
