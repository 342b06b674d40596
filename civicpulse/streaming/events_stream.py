"""Stream of delivered event records -> store of the newest version of each event."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from civicpulse.plans.clean import EVENT_VERSION_ORDER
from civicpulse.sources import store
from civicpulse.sources.tables import table_path
from civicpulse.streaming.latest_store import LatestStore, file_stream, run_stream


def event_store(spark: SparkSession, root: str) -> LatestStore:
    return LatestStore(spark, f"{root}/events_latest", ["event_id_cnty"], EVENT_VERSION_ORDER)


def stream_events_upsert(spark: SparkSession, source_path: str, root: str, max_files_per_trigger: int = 1) -> DataFrame:
    """Read event records from ``source_path`` as a stream and keep the newest version per event id."""
    schema = spark.read.parquet(source_path).schema
    src = file_stream(spark, source_path, schema, max_files_per_trigger)
    target = event_store(spark, root)
    run_stream(spark, src, target, f"{root}/_checkpoints/events_latest",
               prepare=lambda df: df.where(F.col("event_id_cnty").isNotNull()))
    return target.state().select(*schema.names)


def stream_events_upsert_job(spark: SparkSession, base_dir: str) -> DataFrame:
    return stream_events_upsert(spark, table_path(base_dir, "conflict_events"), store.fresh_root(spark, "stream"))
