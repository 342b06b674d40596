"""Dense calendar spines built from the span of the data (no driver round trip)."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def month_spine(df: DataFrame, month_col: str, name: str = "event_month") -> DataFrame:
    """Every calendar month from the earliest to the latest value of ``month_col`` (a month-start DATE)."""
    span = df.agg(F.min(month_col).alias("lo"), F.max(month_col).alias("hi"))
    return span.where(F.col("lo").isNotNull()).select(
        F.explode(F.sequence("lo", "hi", F.expr("interval 1 month"))).alias(name)
    )


def day_spine(df: DataFrame, date_col: str, name: str = "date") -> DataFrame:
    """Every calendar day from the earliest to the latest value of ``date_col``."""
    span = df.agg(F.min(date_col).alias("lo"), F.max(date_col).alias("hi"))
    return span.where(F.col("lo").isNotNull()).select(
        F.explode(F.sequence("lo", "hi", F.expr("interval 1 day"))).alias(name)
    )
