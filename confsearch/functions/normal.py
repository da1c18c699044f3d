"""The standard normal distribution as native Column expressions.

Spark SQL has no ``erf``; the CDF below is the double-precision rational approximation of
Hart (1968) in the form published by West (2005), and the quantile is Acklam's rational
approximation refined by one Halley step.
"""

from __future__ import annotations

import math

from pyspark.sql import Column
from pyspark.sql import functions as F

_SQRT2PI = math.sqrt(2.0 * math.pi)

# Hart's coefficients for the normal tail, numerator then denominator, highest power first.
_HART_NUM = [0.0352624965998911, 0.700383064443688, 6.37396220353165, 33.912866078383,
             112.079291497871, 221.213596169931, 220.206867912376]
_HART_DEN = [0.0883883476483184, 1.75566716318264, 16.064177579207, 86.7807322029461,
             296.564248779674, 637.333633378831, 793.826512519948, 440.413735824752]

# Acklam's coefficients for the normal quantile: a (central numerator), b (central
# denominator), c (tail numerator), d (tail denominator), highest power first.
_ACKLAM_A = [-3.969683028665376e+01, 2.209460984245205e+02, -2.759285104469687e+02,
             1.383577518672690e+02, -3.066479806614716e+01, 2.506628277459239e+00]
_ACKLAM_B = [-5.447609879822406e+01, 1.615858368580409e+02, -1.556989798598866e+02,
             6.680131188771972e+01, -1.328068155288572e+01]
_ACKLAM_C = [-7.784894002430293e-03, -3.223964580411365e-01, -2.400758277161838e+00,
             -2.549732539343734e+00, 4.374664141464968e+00, 2.938163982698783e+00]
_ACKLAM_D = [7.784695709041462e-03, 3.224671290700398e-01, 2.445134137142996e+00,
             3.754408661907416e+00]


def let(value: Column, body) -> Column:
    """Evaluate ``body(v)`` with ``v`` bound to ``value`` once.

    Column expressions are trees; using a sub-expression several times copies it, and nested
    formulas grow exponentially.  A one-element ``transform`` binds it to a lambda variable.
    """
    return F.element_at(F.transform(F.array(value), body), 1)


def _horner(x: Column, coeffs: list[float]) -> Column:
    acc = F.lit(coeffs[0])
    for c in coeffs[1:]:
        acc = acc * x + F.lit(c)
    return acc


def norm_pdf(x: Column) -> Column:
    """Standard normal density."""
    return F.exp(-0.5 * x * x) / F.lit(_SQRT2PI)


def norm_cdf(x: Column) -> Column:
    """Standard normal CDF, absolute error about 1e-15."""
    return let(x.cast("double"), _norm_cdf)


def _norm_cdf(x: Column) -> Column:
    ax = F.abs(x)
    e = F.exp(-0.5 * ax * ax)
    central = e * _horner(ax, _HART_NUM) / _horner(ax, _HART_DEN)
    frac = ax + F.lit(1.0) / (ax + F.lit(2.0) / (ax + F.lit(3.0) / (ax + F.lit(4.0) / (ax + F.lit(0.65)))))
    tail = e / frac / F.lit(_SQRT2PI)
    lower = (F.when(ax > F.lit(37.0), F.lit(0.0))
             .when(ax < F.lit(7.07106781186547), central)
             .otherwise(tail))
    return F.when(x.isNull(), F.lit(None).cast("double")).when(x > 0, F.lit(1.0) - lower).otherwise(lower)


def norm_ppf(p: Column) -> Column:
    """Standard normal quantile for p in (0, 1)."""
    return let(p.cast("double"), lambda q: let(_acklam(q), lambda x: _halley(q, x)))


def _halley(p: Column, x: Column) -> Column:
    # One Halley refinement step brings the error to machine precision.
    return let(norm_cdf(x) - p, lambda err: let(err * F.lit(_SQRT2PI) * F.exp(0.5 * x * x),
                                                 lambda u: x - u / (F.lit(1.0) + 0.5 * x * u)))


def _acklam(p: Column) -> Column:
    p_low = 0.02425
    q = p - F.lit(0.5)
    r = q * q
    central = q * _horner(r, _ACKLAM_A) / (_horner(r, _ACKLAM_B) * r + F.lit(1.0))
    ql = F.sqrt(F.lit(-2.0) * F.log(p))
    low = _horner(ql, _ACKLAM_C) / (_horner(ql, _ACKLAM_D) * ql + F.lit(1.0))
    qh = F.sqrt(F.lit(-2.0) * F.log(F.lit(1.0) - p))
    high = -_horner(qh, _ACKLAM_C) / (_horner(qh, _ACKLAM_D) * qh + F.lit(1.0))
    return F.when(p < F.lit(p_low), low).when(p > F.lit(1.0 - p_low), high).otherwise(central)
