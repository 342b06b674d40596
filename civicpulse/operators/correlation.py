"""Pearson correlation over aligned series, with the minimum-sample and constant-series gates."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from civicpulse.functions.stats import p_value


def _paired(x: Column, y: Column) -> tuple[Column, Column]:
    both = x.isNotNull() & y.isNotNull()
    return F.when(both, x.cast("double")), F.when(both, y.cast("double"))


def gated_corr(x: Column, y: Column, min_n: int) -> tuple[Column, Column]:
    """(n, r) aggregates over pairs where both values are present (pairwise-complete).

    r = cov / (sd_x * sd_y) with a guarded division: a constant side gives null instead of the
    division-by-zero error that ``corr`` raises under ANSI mode; r is also null when n < min_n.
    """
    xm, ym = _paired(x, y)
    n = F.count(xm)
    r = F.try_divide(F.covar_pop(xm, ym), F.stddev_pop(xm) * F.stddev_pop(ym))
    r = F.when(r > 1.0, 1.0).when(r < -1.0, -1.0).otherwise(r)
    return n, F.when(n >= min_n, r)


def pair_stats(df: DataFrame, pairs: list[tuple[str, str, Column, Column]], min_n: int) -> DataFrame:
    """One row per (x, y) name pair with n and r, computed in a single aggregate over ``df``.

    ``pairs`` holds (x_name, y_name, x_column, y_column).  All pairs share one scan; the result is
    unpivoted with ``inline`` to rows.
    """
    aggs = []
    for i, (_, _, xc, yc) in enumerate(pairs):
        n, r = gated_corr(xc, yc, min_n)
        aggs += [n.alias(f"n{i}"), r.alias(f"r{i}")]
    wide = df.agg(*aggs)
    rows = F.array(*[
        F.struct(F.lit(xn).alias("x"), F.lit(yn).alias("y"), F.col(f"n{i}").cast("long").alias("n"),
                 F.col(f"r{i}").cast("double").alias("r"), F.lit(i).alias("_i"))
        for i, (xn, yn, _, _) in enumerate(pairs)
    ])
    return wide.select(F.inline(rows))


def regression_stats(df: DataFrame, pairs: list[tuple[str, str, Column, Column]], min_n: int) -> DataFrame:
    """Least-squares line y = intercept + slope * x per pair: n, slope, intercept, r, r2, p_value."""
    aggs = []
    for i, (_, _, xc, yc) in enumerate(pairs):
        x, y = xc.cast("double"), yc.cast("double")
        n, r = gated_corr(x, y, min_n)
        xm, ym = _paired(x, y)
        slope = F.try_divide(F.covar_pop(xm, ym), F.var_pop(xm))
        aggs += [
            n.alias(f"n{i}"), r.alias(f"r{i}"),
            slope.alias(f"s{i}"), (F.avg(ym) - slope * F.avg(xm)).alias(f"b{i}"),
        ]
    wide = df.agg(*aggs)
    rows = F.array(*[
        F.struct(
            F.lit(xn).alias("x"), F.lit(yn).alias("y"), F.col(f"n{i}").cast("long").alias("n"),
            F.when(F.col(f"r{i}").isNotNull(), F.col(f"s{i}")).cast("double").alias("slope"),
            F.when(F.col(f"r{i}").isNotNull(), F.col(f"b{i}")).cast("double").alias("intercept"),
            F.col(f"r{i}").cast("double").alias("r"), F.lit(i).alias("_i"),
        )
        for i, (xn, yn, _, _) in enumerate(pairs)
    ])
    out = wide.select(F.inline(rows))
    return out.withColumn("r2", F.col("r") * F.col("r")).withColumn("p_value", p_value("r", "n"))
