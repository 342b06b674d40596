"""Keep the newest version of each key."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

TEXT_BUCKETS = 1 << 18


def latest_per_key(df: DataFrame, keys: list[str], order: list[str]) -> DataFrame:
    """One row per key: the greatest ``order`` tuple (nulls lowest), then the greatest remaining columns.

    Written as ``max(struct(order..., rest...))`` per key rather than a row_number window: the
    aggregate combines map-side, so a key repeated in millions of rows (a hot id or an
    exact-copy storm) is reduced inside each input task before the shuffle, and ties are broken
    on every column so the result does not depend on input order.
    """
    rest = [c for c in df.columns if c not in keys and c not in order]
    packed = F.struct(*[F.col(c) for c in order + rest]).alias("_v")
    out = df.groupBy(*keys).agg(F.max(packed).alias("_v"))
    return out.select(*keys, *[F.col(f"_v.{c}").alias(c) for c in order + rest]).select(*df.columns)


def latest_without_text(df: DataFrame, keys: list[str], order: list[str], text: str) -> DataFrame:
    """``latest_per_key`` with ``text`` as the last column of the order, for results that don't need the text.

    A hash stands for each text, so that long texts aren't moved and sorted.  Where versions that are equal in
    ``order`` differ in their text, the texts themselves decide: these keys are read again, along with those that
    share their bucket.  Buckets are numbered, so what every task gets of them stays small.
    """
    bucket = F.pmod(F.xxhash64(*keys), F.lit(TEXT_BUCKETS)).cast("int")
    rest = [c for c in df.columns if c not in keys and c not in order and c != text]
    digest = F.xxhash64(text)
    first, last = (F.max(F.struct(*order, h.alias("_hash"), *rest)) for h in (digest, F.bitwise_not(digest)))
    found = df.groupBy(*keys).agg(first.alias("_v"), last.alias("_w")).withColumn("_bucket", bucket)
    differ = F.broadcast(found.where(F.col("_v._hash") != F.bitwise_not(F.col("_w._hash"))).select("_bucket").distinct())
    columns = [c for c in df.columns if c != text]
    alike = found.join(differ, "_bucket", "left_anti").select(*keys, *[F.col(f"_v.{c}").alias(c) for c in order + rest]).select(*columns)
    again = df.withColumn("_bucket", bucket).join(differ, "_bucket", "left_semi").select(*df.columns)
    return alike.unionByName(latest_per_key(again, keys, [*order, text]).select(*columns))


def top_by(order: list[Column], payload: list[str]) -> Column:
    """Aggregate expression returning the ``payload`` struct of the row with the greatest ``order``."""
    return F.max(F.struct(*order, *[F.col(c) for c in payload]))
