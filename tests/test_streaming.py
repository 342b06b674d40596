"""Streams over a landing folder of several files, stopped and restarted from the checkpoint."""

from pyspark.sql import functions as F
from civicpulse.plans import clean
from civicpulse.sources.tables import Tables
from civicpulse.streaming import events_stream, trends_stream


def _land(df, folder, parts):
    """Write the rows as several files in shuffled order, as a stream source would see them."""
    df.withColumn("_p", F.pmod(F.xxhash64("timestamp"), F.lit(parts))).repartition(parts, "_p").drop("_p") \
        .write.mode("append").parquet(folder)


def _rows(df):
    return sorted((tuple(r) for r in df.collect()), key=repr)


def test_event_stream_restart(spark, data_dir, scratch):
    raw = Tables(spark, f"{data_dir}/sf0.001").conflict_events
    land = f"{scratch}/landing"
    half = raw.where(F.col("timestamp") % 2 == 0)
    _land(half, land, 3)
    first = events_stream.stream_events_upsert(spark, land, f"{scratch}/store")
    _land(raw.where(F.col("timestamp") % 2 == 1), land, 3)
    # restart: the checkpoint skips the files already read
    final = events_stream.stream_events_upsert(spark, land, f"{scratch}/store")
    expected = clean.newest_events(raw.where(F.col("event_id_cnty").isNotNull()))
    assert first.count() <= final.count()
    assert _rows(final) == _rows(expected.select(*final.columns))


def test_many_batches_write_little(spark, data_dir, scratch):
    """The store is not written anew for every micro-batch, and a merge that never came is made up for."""
    raw = Tables(spark, f"{data_dir}/sf0.001").conflict_events
    _land(raw, f"{scratch}/landing", 16)
    got = events_stream.stream_events_upsert(spark, f"{scratch}/landing", f"{scratch}/store")
    assert spark.read.parquet(f"{scratch}/store/events_latest/snapshot-*/state").count() < 3 * got.count()
    late = raw.limit(1).withColumn("timestamp", F.lit(1 << 40)).withColumn("notes", F.lit("late"))
    target = events_stream.event_store(spark, f"{scratch}/store")
    target.apply(late)
    target.apply(late)
    assert target.state().where("notes = 'late'").count() == 1 and target.state().count() == got.count()
    assert target.current()["state"].where("notes = 'late'").count() == 0
    again = events_stream.stream_events_upsert(spark, f"{scratch}/landing", f"{scratch}/store")
    assert _rows(again) == _rows(target.current()["state"].select(*again.columns)) and again.where("notes = 'late'").count() == 1


def test_trends_stream_matches_clean(spark, data_dir, scratch):
    raw = Tables(spark, f"{data_dir}/sf0.01").search_trends
    land = f"{scratch}/landing"
    _land(raw, land, 3)
    got = trends_stream.stream_search_trends_latest(spark, land, f"{scratch}/store")
    exp = clean.clean_search_trends(raw).select(*trends_stream.KEY, "trend_score", "timestamp_datetime")
    assert _rows(got) == _rows(exp)
