"""Stream of fetched search-interest points -> newest point per (geography, week, term)."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from civicpulse.functions.text import lower_latin
from civicpulse.sources import store
from civicpulse.sources.tables import table_path
from civicpulse.streaming.latest_store import LatestStore, file_stream, run_stream

KEY = ["geography", "event_date", "search_term"]


def _prepare(df: DataFrame) -> DataFrame:
    t = df.select("geography", F.col("event_date").cast("date").alias("event_date"),
                  lower_latin(F.trim("search_term")).alias("search_term"), "timestamp", "trend_score")
    return t.where(F.col("event_date").isNotNull() & F.col("search_term").isNotNull() & F.col("trend_score").isNotNull())


def stream_search_trends_latest(spark: SparkSession, source_path: str, root: str, max_files_per_trigger: int = 1) -> DataFrame:
    schema = spark.read.parquet(source_path).schema
    src = file_stream(spark, source_path, schema, max_files_per_trigger)
    target = LatestStore(spark, f"{root}/search_trends_latest", KEY, ["timestamp", "trend_score"])
    run_stream(spark, src, target, f"{root}/_checkpoints/search_trends_latest", prepare=_prepare)
    return target.state().select(*KEY, "trend_score", F.timestamp_seconds("timestamp").alias("timestamp_datetime"))


def stream_search_trends_latest_job(spark: SparkSession, base_dir: str) -> DataFrame:
    return stream_search_trends_latest(spark, table_path(base_dir, "search_trends"), store.fresh_root(spark, "stream"))
