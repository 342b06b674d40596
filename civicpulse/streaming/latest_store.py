"""Keep-newest store maintained by micro-batches (``foreachBatch``).

A micro-batch is upserted by adding its records beside the newest snapshot of the store.  Readers see
one row per key, the newest version over both, so late records of any age win only if they are newer.
Once the added records outweigh the snapshot several times, and at the end of a run, both are merged into a new
snapshot, so the store writes a few times what it is given, however many micro-batches that takes.

A snapshot is only read once all of its parts are committed, and a replayed micro-batch changes
nothing, so a restart from the stream checkpoint neither loses nor doubles records.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

from civicpulse.operators.dedupe import latest_per_key
from civicpulse.sources import store

MERGE_RATIO = 4


class LatestStore:
    """A keep-newest table under ``table_dir`` with optional derived parts written in the same snapshot.

    ``derived`` has a function for each further part, which makes it from the stored newest versions
    (for example aggregates of them).
    """

    def __init__(self, spark: SparkSession, table_dir: str, key: list[str], order: list[str],
                 derived: dict[str, Callable[[DataFrame], DataFrame]] | None = None):
        self.spark = spark
        self.table_dir = table_dir
        self.key = key
        self.order = order
        self.derived = derived or {}
        self.parts = ["state", *self.derived]

    def _places(self) -> tuple[str | None, str]:
        """The newest snapshot, and the folder of the records added since."""
        path = store.current_snapshot(self.spark, self.table_dir, self.parts)
        return path, f"{self.table_dir}/since-{path.rsplit('/', 1)[1] if path else 'start'}"

    def current(self) -> dict[str, DataFrame] | None:
        """The parts of the newest snapshot, without records added since."""
        path, _ = self._places()
        if path is None:
            return None
        return {p: self.spark.read.parquet(f"{path}/{p}") for p in self.parts}

    def state(self) -> DataFrame | None:
        """The newest version of every record given so far."""
        path, added = self._places()
        stored = [self.spark.read.parquet(p) for p in ([f"{path}/state"] if path else []) + ([added] if store.size(self.spark, added) else [])]
        if len(stored) == 1 and path:
            return stored[0]
        return latest_per_key(stored[0].unionByName(stored[1]) if path else stored[0], self.key, self.order) if stored else None

    def apply(self, batch: DataFrame) -> None:
        path, added = self._places()
        batch.write.mode("append").parquet(added)
        if store.size(self.spark, added) > MERGE_RATIO * (store.size(self.spark, f"{path}/state") if path else 0):
            self.merge()

    def merge(self) -> None:
        """Write a new snapshot if records were added since the newest one."""
        if store.size(self.spark, self._places()[1]):
            store.write_snapshot({"state": self.state(), **self.derived}, self.table_dir)


def file_stream(spark: SparkSession, source_path: str, schema, max_files_per_trigger: int = 1) -> DataFrame:
    """Parquet files under ``source_path`` (a folder of landed files, or a single file) as a stream.

    A single file is addressed as a one-name glob (``dir/{name}``) so the file source lists it
    like a folder of one file.
    """
    parent, name = source_path.rstrip("/").rsplit("/", 1)
    fs, p = store._fs(spark, source_path)
    reader = spark.readStream.schema(schema).option("maxFilesPerTrigger", max_files_per_trigger)
    if fs.getFileStatus(p).isFile():
        return reader.option("basePath", parent).parquet(f"{parent}/{{{name}}}")
    return reader.parquet(source_path)


def run_stream(spark: SparkSession, source: DataFrame, target: LatestStore, checkpoint: str,
               prepare: Callable[[DataFrame], DataFrame] | None = None) -> None:
    """Drive ``source`` (a streaming DataFrame) through ``target`` until all available input is read."""
    def each(df: DataFrame, batch_id: int) -> None:
        target.apply(prepare(df) if prepare else df)

    q = source.writeStream.foreachBatch(each).option("checkpointLocation", checkpoint).trigger(availableNow=True).start()
    q.awaitTermination()
    if q.exception() is not None:
        raise q.exception()
    target.merge()
