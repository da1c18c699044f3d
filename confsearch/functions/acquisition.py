"""Acquisition functions over a mean and a variance column (smaller loss is better)."""

from __future__ import annotations

import math

import numpy as np
from pyspark.sql import Column
from pyspark.sql import functions as F

from confsearch.functions.normal import norm_cdf, norm_pdf

EI_SD_FLOOR = 1e-6  # added to the standard deviation before dividing


def expected_improvement(mu: Column, var: Column, best: Column) -> Column:
    """EI of a normal prediction below ``best``:
    Z = (best - mu) / (sd + 1e-6), EI = sd * (Z * Phi(Z) + phi(Z)), sd = sqrt(max(var, 0))."""
    sd = F.sqrt(F.greatest(var, F.lit(0.0)))
    z = (best - mu) / (sd + F.lit(EI_SD_FLOOR))
    return sd * (z * norm_cdf(z) + norm_pdf(z))


def expected_improvements(mu: np.ndarray, var: np.ndarray, best: float) -> np.ndarray:
    """:func:`expected_improvement` for arrays, for use within a task."""
    sd = np.sqrt(np.maximum(var, 0.0))
    z = (best - mu) / (sd + EI_SD_FLOOR)
    cdf = np.array([0.5 * math.erfc(-v / math.sqrt(2.0)) for v in z])
    return sd * (z * cdf + np.exp(-0.5 * z * z) / math.sqrt(2.0 * math.pi))


def upper_confidence(mu: Column, var: Column, lam: Column) -> Column:
    """Upper-confidence score -mu + lambda * var (on the variance, not the deviation)."""
    return -mu + lam * var
