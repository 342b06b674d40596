"""Aggregation helpers: shares, sorted distinct lists, ranked top-k and bottom-k, numeric summaries."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def with_share(df: DataFrame, count_col: str, out: str = "pct_of_events", by: list[str] | None = None) -> DataFrame:
    """``out`` = 100 * count / total count (of the partition ``by``, else of the whole table).

    The total is a one-row global aggregate of the already-grouped table, broadcast (its size is
    one row by construction) and attached on a constant key, so no rows funnel into one task.
    """
    if by:
        total = df.groupBy(*by).agg(F.sum(count_col).alias("_total"))
        return df.join(total, by, "left").withColumn(out, 100.0 * F.col(count_col) / F.col("_total")).drop("_total")
    return attach_scalar(df, df.agg(F.sum(count_col).alias("_total"))).withColumn(
        out, 100.0 * F.col(count_col) / F.col("_total")
    ).drop("_total")


def attach_scalar(df: DataFrame, one_row: DataFrame) -> DataFrame:
    """Add the columns of a one-row aggregate to every row (broadcast join on a constant key)."""
    left = df.withColumn("_one", F.lit(1))
    right = one_row.withColumn("_one", F.lit(1))
    return left.join(F.broadcast(right), "_one", "left").drop("_one")


def sorted_joined(col: str, sep: str = ", ") -> Column:
    """Distinct non-null values, sorted (code-point order) and joined."""
    return F.array_join(F.array_sort(F.collect_set(col)), sep)


def rank_top(df: DataFrame, order: list[Column], k: int, rank_col: str = "rank") -> DataFrame:
    """First ``k`` rows by ``order`` with rank 1..k (a bounded top-k: TakeOrderedAndProject)."""
    top = df.orderBy(*order).limit(k)
    w = Window.orderBy(*order)
    return top.select(F.row_number().over(w).cast("int").alias(rank_col), *df.columns)


def top_bottom(df: DataFrame, by: str, n: int, tiebreak: list[str]) -> DataFrame:
    """The ``n`` greatest and ``n`` smallest rows by ``by`` (nulls left out), tagged side/rank.

    Each side is a bounded top-k (TakeOrderedAndProject), so only 2n rows leave the map tasks.
    Ties on ``by`` are ordered by ``tiebreak`` ascending; a row may be on both sides when the
    table has fewer than 2n rows.
    """
    d = df.where(F.col(by).isNotNull())
    ties = [F.asc(c) for c in tiebreak]
    top = rank_top(d, [F.desc(by), *ties], n).withColumn("side", F.lit("top"))
    bottom = rank_top(d, [F.asc(by), *ties], n).withColumn("side", F.lit("bottom"))
    return top.unionByName(bottom).select("side", "rank", *df.columns)


SUMMARY_STATS = ["count", "mean", "stddev", "min", "p25", "p50", "p75", "max"]


def numeric_summary(df: DataFrame, cols: list[str], accuracy: int = 10000) -> DataFrame:
    """count, mean, sample stddev, min, approximate quartiles and max of each column, one row per column.

    All columns are summarised in one aggregation pass (quartiles from Greenwald-Khanna sketches,
    rank error about 1/accuracy), which combines map-side; the one-row result is unpivoted.
    """
    aggs = []
    for c in cols:
        x = F.col(c).cast("double")
        q = F.percentile_approx(x, [0.25, 0.5, 0.75], accuracy)
        aggs += [F.count(x).alias(f"{c}__count"), F.avg(x).alias(f"{c}__mean"), F.stddev_samp(x).alias(f"{c}__stddev"),
                 F.min(x).alias(f"{c}__min"), q.alias(f"{c}__q"), F.max(x).alias(f"{c}__max")]
    rows = F.array(*[F.struct(
        F.lit(c).alias("column_name"), F.col(f"{c}__count").alias("count"), F.col(f"{c}__mean").alias("mean"),
        F.col(f"{c}__stddev").alias("stddev"), F.col(f"{c}__min").alias("min"),
        F.col(f"{c}__q")[0].alias("p25"), F.col(f"{c}__q")[1].alias("p50"), F.col(f"{c}__q")[2].alias("p75"),
        F.col(f"{c}__max").alias("max")) for c in cols])
    return df.agg(*aggs).select(F.inline(rows))
