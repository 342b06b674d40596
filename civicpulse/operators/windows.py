"""Period windows over small aggregated series (weekly / monthly tables).

These windows have no partition key, so Spark runs them in one task.  They are only applied
after aggregation to a calendar spine (hundreds of rows), never to raw facts.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F


def add_lags(df: DataFrame, order: str, cols: dict[str, str], lags=(1, 2, 3)) -> DataFrame:
    """``{out_prefix: col}`` -> columns ``<out_prefix>_lag<n>`` = value n rows earlier."""
    w = Window.orderBy(order)
    return df.select("*", *[F.lag(c, n).over(w).alias(f"{p}_lag{n}") for p, c in cols.items() for n in lags])


def add_rolling_avg(df: DataFrame, order: str, cols: dict[str, str], n: int = 3) -> DataFrame:
    """``{out: col}`` -> mean of non-null values over the current and ``n - 1`` earlier rows."""
    w = Window.orderBy(order).rowsBetween(-(n - 1), 0)
    return df.select("*", *[F.avg(c).over(w).cast("double").alias(o) for o, c in cols.items()])


def forward_fill(df: DataFrame, order: list[str], cols: list[str]) -> DataFrame:
    """Replace nulls by the latest earlier non-null value of the same column (unbounded look-back)."""
    w = Window.orderBy(*order).rowsBetween(Window.unboundedPreceding, 0)
    others = [c for c in df.columns if c not in cols]
    return df.select(*others, *[F.last(c, ignorenulls=True).over(w).alias(c) for c in cols]).select(*df.columns)
