"""Maps between the unit cube and native setting values, as Column expressions.

Every search dimension is a coordinate in [0,1].  Its native value follows its kind:
linear and logarithmic ranges, booleans, integers and categories.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

INTEGER_EPS = 1e-8  # widens each integer step so that u = 1 maps to the last value
INACTIVE_VALUE = 0.5  # coordinate a surrogate sees for a dimension that is switched off


def linear_value(u: Column, lo: Column, hi: Column) -> Column:
    """lo + (hi - lo) * u."""
    return lo + (hi - lo) * u


def log_value(u: Column, lo: Column, hi: Column) -> Column:
    """10 ** ((log10 hi - log10 lo) * u + log10 lo)."""
    return F.pow(F.lit(10.0), (F.log10(hi) - F.log10(lo)) * u + F.log10(lo))


def binary_value(u: Column) -> Column:
    """False below one half, true from one half."""
    return u >= F.lit(0.5)


def integer_value(u: Column, lo: Column, n: Column) -> Column:
    """lo + floor(u / (1/n + 1e-8)): n equal steps over [0,1]."""
    return lo + F.floor(u / (F.lit(1.0) / n + F.lit(INTEGER_EPS)))


def category_index(u: Column, n: Column) -> Column:
    """Category id of a coordinate: floor(u * n), capped at n - 1."""
    return F.least(F.floor(u * n), n - F.lit(1)).cast("int")


def category_centre(k: Column, n: Column) -> Column:
    """Coordinate at the centre of category k: (k + 0.5) / n."""
    return (k + F.lit(0.5)) / n


def category_value(u: Column, n: Column, values: Column) -> Column:
    """Category name of a coordinate (``values`` is 0-based in the formula, 1-based in SQL)."""
    return F.element_at(values, category_index(u, n) + F.lit(1))


def argmax_position(block: Column) -> Column:
    """0-based position of the largest value of an array, the last one on ties.

    A coordinate on the border between two categories is as close to both and belongs to the upper
    one, as ``category_index`` has it."""
    return (F.size(block) - F.array_position(F.reverse(block), F.array_max(block))).cast("int")
