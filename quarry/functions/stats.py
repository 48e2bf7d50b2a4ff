"""Tail probabilities of the chi-square and Student t distributions.

These run as Arrow-batched pandas functions over small result tables (one
row per test or coefficient), never over the data itself.
"""

from __future__ import annotations

import math

import numpy as np
import pandas as pd
from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.types import DoubleType

_EPS = 1e-15
_TINY = 1e-300


def _gamma_p_series(a: float, x: float) -> float:
    term = 1.0 / a
    total = term
    n = a
    for _ in range(10_000):
        n += 1.0
        term *= x / n
        total += term
        if abs(term) < abs(total) * _EPS:
            break
    return total * math.exp(-x + a * math.log(x) - math.lgamma(a))


def _gamma_q_fraction(a: float, x: float) -> float:
    b = x + 1.0 - a
    c = 1.0 / _TINY
    d = 1.0 / b
    h = d
    for i in range(1, 10_000):
        an = -i * (i - a)
        b += 2.0
        d = an * d + b
        d = _TINY if abs(d) < _TINY else d
        c = b + an / c
        c = _TINY if abs(c) < _TINY else c
        d = 1.0 / d
        delta = d * c
        h *= delta
        if abs(delta - 1.0) < _EPS:
            break
    return math.exp(-x + a * math.log(x) - math.lgamma(a)) * h


def gamma_q(a: float, x: float) -> float:
    """Regularized upper incomplete gamma Q(a, x)."""
    if x <= 0:
        return 1.0
    if x < a + 1.0:
        return 1.0 - _gamma_p_series(a, x)
    return _gamma_q_fraction(a, x)


def chi2_upper(x: float, dof: float) -> float:
    """P(X >= x) for a chi-square variable with ``dof`` degrees of freedom."""
    if x is None or dof is None or dof <= 0 or math.isnan(x):
        return float("nan")
    return gamma_q(dof / 2.0, x / 2.0)


def _beta_fraction(a: float, b: float, x: float) -> float:
    qab, qap, qam = a + b, a + 1.0, a - 1.0
    c, d = 1.0, 1.0 - qab * x / qap
    d = _TINY if abs(d) < _TINY else d
    d = 1.0 / d
    h = d
    for m in range(1, 10_000):
        m2 = 2 * m
        aa = m * (b - m) * x / ((qam + m2) * (a + m2))
        d = 1.0 + aa * d
        d = _TINY if abs(d) < _TINY else d
        c = 1.0 + aa / c
        c = _TINY if abs(c) < _TINY else c
        d = 1.0 / d
        h *= d * c
        aa = -(a + m) * (qab + m) * x / ((a + m2) * (qap + m2))
        d = 1.0 + aa * d
        d = _TINY if abs(d) < _TINY else d
        c = 1.0 + aa / c
        c = _TINY if abs(c) < _TINY else c
        d = 1.0 / d
        delta = d * c
        h *= delta
        if abs(delta - 1.0) < _EPS:
            break
    return h


def beta_inc(a: float, b: float, x: float) -> float:
    """Regularized incomplete beta I_x(a, b)."""
    if x <= 0:
        return 0.0
    if x >= 1:
        return 1.0
    front = math.exp(math.lgamma(a + b) - math.lgamma(a) - math.lgamma(b)
                     + a * math.log(x) + b * math.log(1.0 - x))
    if x < (a + 1.0) / (a + b + 2.0):
        return front * _beta_fraction(a, b, x) / a
    return 1.0 - front * _beta_fraction(b, a, 1.0 - x) / b


def t_two_sided(t: float, dof: float) -> float:
    """Two-sided p value of Student's t with ``dof`` degrees of freedom."""
    if t is None or dof is None or dof <= 0 or math.isnan(t):
        return float("nan")
    return beta_inc(dof / 2.0, 0.5, dof / (dof + t * t))


@F.pandas_udf(DoubleType())
def _chi2_upper_udf(x: pd.Series, dof: pd.Series) -> pd.Series:
    return pd.Series([None if (pd.isna(a) or pd.isna(k)) else chi2_upper(float(a), float(k))
                      for a, k in zip(x, dof)], dtype="float64")


@F.pandas_udf(DoubleType())
def _t_two_sided_udf(t: pd.Series, dof: pd.Series) -> pd.Series:
    return pd.Series([None if (pd.isna(a) or pd.isna(k)) else t_two_sided(float(a), float(k))
                      for a, k in zip(t, dof)], dtype="float64")


def chi2_p_value(statistic, dof) -> Column:
    """Upper-tail chi-square probability, for small result tables."""
    s = F.col(statistic) if isinstance(statistic, str) else statistic
    k = F.col(dof) if isinstance(dof, str) else dof
    return _chi2_upper_udf(s.cast("double"), k.cast("double"))


def t_p_value(t_value, dof) -> Column:
    """Two-sided Student t probability, for small result tables."""
    t = F.col(t_value) if isinstance(t_value, str) else t_value
    k = F.col(dof) if isinstance(dof, str) else dof
    return _t_two_sided_udf(t.cast("double"), k.cast("double"))


def normal_pdf(x, mean, sd) -> Column:
    """Density of N(mean, sd^2) at x, as a column expression."""
    z = (x - mean) / sd
    return F.exp(-0.5 * z * z) / (sd * float(np.sqrt(2.0 * np.pi)))
