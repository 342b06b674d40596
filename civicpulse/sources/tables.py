"""Raw table access.  Every table is one Parquet dataset named ``<name>.parquet`` under a folder."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

RAW_TABLES = (
    "conflict_events",
    "event_labels",
    "search_trends",
    "media_topics",
    "econ_quarterly",
    "world_indicators",
    "boundaries",
    "trend_payloads",
)


def table_path(base_dir: str, name: str) -> str:
    return f"{base_dir.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, base_dir: str, name: str) -> DataFrame:
    """Read one raw table; column pruning and filter pushdown reach the Parquet scan."""
    return spark.read.parquet(table_path(base_dir, name))


class Tables:
    """Lazy accessor for the raw tables of one folder: ``Tables(spark, d).conflict_events``."""

    def __init__(self, spark: SparkSession, base_dir: str):
        self.spark = spark
        self.base_dir = base_dir

    def __getattr__(self, name: str) -> DataFrame:
        if name.startswith("_"):
            raise AttributeError(name)
        return read_table(self.spark, self.base_dir, name)
