"""Tail probabilities of Student's t and chi-square distributions.

Spark has no built-in distribution functions, so these run as Arrow-batched
pandas UDFs. They are applied to already-aggregated rows (one per group), so
the Python work is tiny however large the input table is.
"""

from __future__ import annotations

import math

import pandas as pd
from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql import types as T

_EPS = 1e-15
_TINY = 1e-300


def _beta_fraction(a: float, b: float, x: float) -> float:
    """Continued fraction of the incomplete beta function (modified Lentz)."""
    qab, qap, qam = a + b, a + 1.0, a - 1.0
    c, d = 1.0, 1.0 - qab * x / qap
    d = 1.0 / (d if abs(d) > _TINY else _TINY)
    h = d
    for m in range(1, 10_000):
        m2 = 2 * m
        aa = m * (b - m) * x / ((qam + m2) * (a + m2))
        d = 1.0 + aa * d
        d = 1.0 / (d if abs(d) > _TINY else _TINY)
        c = 1.0 + aa / c
        c = c if abs(c) > _TINY else _TINY
        h *= d * c
        aa = -(a + m) * (qab + m) * x / ((a + m2) * (qap + m2))
        d = 1.0 + aa * d
        d = 1.0 / (d if abs(d) > _TINY else _TINY)
        c = 1.0 + aa / c
        c = c if abs(c) > _TINY else _TINY
        delta = d * c
        h *= delta
        if abs(delta - 1.0) < _EPS:
            break
    return h


def regularized_beta(a: float, b: float, x: float) -> float:
    """I_x(a, b), the regularized incomplete beta function, for a, b > 0 and 0 <= x <= 1."""
    if x <= 0.0:
        return 0.0
    if x >= 1.0:
        return 1.0
    log_front = math.lgamma(a + b) - math.lgamma(a) - math.lgamma(b) + a * math.log(x) + b * math.log1p(-x)
    if x < (a + 1.0) / (a + b + 2.0):
        return math.exp(log_front) * _beta_fraction(a, b, x) / a
    return 1.0 - math.exp(log_front) * _beta_fraction(b, a, 1.0 - x) / b


def t_two_sided(t: float | None, df: float | None) -> float | None:
    """P(|T| >= |t|) for Student's t with df degrees of freedom."""
    if t is None or df is None or math.isnan(t) or math.isnan(df) or df <= 0:
        return None
    if math.isinf(t):
        return 0.0
    return min(1.0, max(0.0, regularized_beta(df / 2.0, 0.5, df / (df + t * t))))


def chi_square_1df_upper(x: float | None) -> float | None:
    """P(X >= x) for a chi-square variable with one degree of freedom."""
    if x is None or math.isnan(x) or x < 0:
        return None
    return math.erfc(math.sqrt(x / 2.0))


def _clean(v):
    return None if v is None or (isinstance(v, float) and math.isnan(v)) else float(v)


@F.pandas_udf(T.DoubleType())
def _t_two_sided_udf(t: pd.Series, df: pd.Series) -> pd.Series:
    return pd.Series([t_two_sided(_clean(a), _clean(b)) for a, b in zip(t, df)], dtype="float64")


@F.pandas_udf(T.DoubleType())
def _chi_square_1df_udf(x: pd.Series) -> pd.Series:
    return pd.Series([chi_square_1df_upper(_clean(a)) for a in x], dtype="float64")


def t_test_p_value(t: Column, df: Column) -> Column:
    """Two-sided p-value of a t statistic; NULL when t or df is NULL."""
    return F.when(t.isNotNull() & df.isNotNull(), _t_two_sided_udf(t, df))


def chi_square_p_value(x: Column) -> Column:
    """Upper-tail p-value of a one-degree-of-freedom chi-square statistic."""
    return F.when(x.isNotNull(), _chi_square_1df_udf(x))
