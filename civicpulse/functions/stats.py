"""Statistical expressions: two-sided p-values of Pearson r and strength / significance labels.

The p-value needs the Student-t tail, which Spark SQL lacks.  It is computed by a vectorised
pandas UDF on result rows only (one row per tested pair), through the regularised incomplete
beta function: p = I_x(df/2, 1/2) with x = df / (df + t^2), t = r * sqrt(df / (1 - r^2)).
"""

from __future__ import annotations

import math

import numpy as np
import pandas as pd
from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import pandas_udf
from pyspark.sql.types import DoubleType


def _make_p_value_udf():
    """Build the p-value UDF with all helpers nested, so workers need only numpy and pandas."""

    def betacf(a: float, b: float, x: float) -> float:
        # continued fraction of the incomplete beta function (modified Lentz)
        tiny = 1e-300
        qab, qap, qam = a + b, a + 1.0, a - 1.0
        c, d = 1.0, 1.0 - qab * x / qap
        d = 1.0 / (d if abs(d) > tiny else tiny)
        h = d
        for m in range(1, 10000):
            m2 = 2 * m
            aa = m * (b - m) * x / ((qam + m2) * (a + m2))
            d = 1.0 + aa * d
            d = 1.0 / (d if abs(d) > tiny else tiny)
            c = 1.0 + aa / c
            c = c if abs(c) > tiny else tiny
            h *= d * c
            aa = -(a + m) * (qab + m) * x / ((a + m2) * (qap + m2))
            d = 1.0 + aa * d
            d = 1.0 / (d if abs(d) > tiny else tiny)
            c = 1.0 + aa / c
            c = c if abs(c) > tiny else tiny
            delta = d * c
            h *= delta
            if abs(delta - 1.0) < 1e-15:
                break
        return h

    def reg_inc_beta(a: float, b: float, x: float) -> float:
        if x <= 0.0:
            return 0.0
        if x >= 1.0:
            return 1.0
        ln_front = math.lgamma(a + b) - math.lgamma(a) - math.lgamma(b) + a * math.log(x) + b * math.log1p(-x)
        if x < (a + 1.0) / (a + b + 2.0):
            return math.exp(ln_front) * betacf(a, b, x) / a
        return 1.0 - math.exp(ln_front) * betacf(b, a, 1.0 - x) / b

    def p_of(r: float, n: float) -> float:
        if math.isnan(r) or math.isnan(n) or n < 3:
            return float("nan")
        if abs(r) >= 1.0:
            return 0.0
        df = n - 2.0
        t2 = r * r * df / (1.0 - r * r)
        return reg_inc_beta(df / 2.0, 0.5, df / (df + t2))

    def p_values(r: pd.Series, n: pd.Series) -> pd.Series:
        rr = r.astype("float64").to_numpy()
        nn = n.astype("float64").to_numpy()
        return pd.Series(np.array([p_of(a, b) for a, b in zip(rr, nn)], dtype="float64"))

    def f_tail(f: float, p: float, d: float) -> float:
        """Upper tail of the F distribution with ``p`` and ``d`` degrees of freedom."""
        return reg_inc_beta(d / 2.0, p / 2.0, d / (d + p * f)) if f > 0.0 else 1.0

    return pandas_udf(p_values, DoubleType()), p_of, f_tail


_p_value_udf, pearson_p_value, f_upper_tail = _make_p_value_udf()


def p_value(r: Column | str, n: Column | str) -> Column:
    """Two-sided p-value column for Pearson ``r`` over ``n`` pairs (null where r is null)."""
    rc = F.col(r) if isinstance(r, str) else r
    nc = F.col(n) if isinstance(n, str) else n
    return F.when(rc.isNotNull() & nc.isNotNull(), F.nanvl(_p_value_udf(rc, nc), F.lit(None)))


def strength(r: Column) -> Column:
    """'strong' (|r| > 0.5), 'moderate' (> 0.3) or 'weak'; null for null r."""
    a = F.abs(r)
    return F.when(r.isNull(), None).when(a > 0.5, "strong").when(a > 0.3, "moderate").otherwise("weak")


def significance(p: Column) -> Column:
    """Significance stars: '***' p < 0.001, '**' < 0.01, '*' < 0.05, else 'ns'; null for null p."""
    return (
        F.when(p.isNull(), None)
        .when(p < 0.001, "***")
        .when(p < 0.01, "**")
        .when(p < 0.05, "*")
        .otherwise("ns")
    )
