"""Loads of landed source files into the stored tables, each with a report of what could not be read.

A load stores what it read from the files first.  Report, checks and tables are made from that copy, so
every file is parsed once and a load that stops can be started again.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from civicpulse.plans.indicators import load_world_indicators
from civicpulse.plans.loads import load_events, stored_schema
from civicpulse.sources import readers, store

EVENT_FIELDS = (
    "event_id_cnty", "event_date", "year", "time_precision", "disorder_type", "event_type", "sub_event_type", "actor1", "assoc_actor_1", "inter1", "actor2",
    "assoc_actor_2", "inter2", "interaction", "civilian_targeting", "iso", "region", "country", "admin1", "admin2", "admin3", "location", "latitude", "longitude",
    "geo_precision", "source", "source_scale", "notes", "fatalities", "tags", "timestamp",
)
NUMBERS = ("year", "iso", "geo_precision", "fatalities", "timestamp")
EVENT_RECORD = T.StructType([T.StructField(f, T.LongType() if f in NUMBERS else T.StringType()) for f in EVENT_FIELDS])
INDICATOR_RECORD = "struct<date:string,countryiso3code:string,country:struct<value:string>,indicator:struct<id:string,value:string>,value:string>"


class UnreadableFileError(RuntimeError):
    """Raised when a load that must be complete meets a file that it can't read."""


def _require_readable(files: DataFrame) -> None:
    """Stop if any row of (source_file, problem) has a problem; the message names the first files."""
    bad = files.where("problem is not null").select("source_file", "problem").distinct().orderBy("source_file").limit(10).collect()
    if bad:
        raise UnreadableFileError("; ".join(f"{r.source_file}: {r.problem}" for r in bad))


def load_event_pages(spark: SparkSession, path: str, table_dir: str, as_of: str | None = None) -> DataFrame:
    """Load landed pages of event records into the event store at ``table_dir``; return all their records.

    A page is a JSON object whose list "data" holds the records.  Every page has a row in the report
    ``<table_dir>_pages``: its number of records, how many of their values don't fit the type of their
    column (these are null), names of fields that the store doesn't know yet, and the problem of a page
    that can't be read.  The readable pages are merged by ``load_events``, which checks the schema
    first; unknown fields come into the store as text.
    """
    known = stored_schema(spark, table_dir) if store.current_path(spark, table_dir) else EVENT_RECORD
    landed = store.write_and_read(readers.typed_records(readers.read_lists(spark, path, "data"), known), f"{table_dir}_landed")
    pages = landed.groupBy("source_file").agg(
        F.first("problem").alias("problem"), F.count("record").alias("n_records"), F.sum("n_unreadable").alias("n_unreadable_values"),
        F.array_sort(F.array_distinct(F.flatten(F.collect_set(F.map_keys("other"))))).alias("new_fields"),
    )
    pages = store.write_and_read(pages, f"{table_dir}_pages")
    new = sorted(r[0] for r in pages.select(F.explode("new_fields")).distinct().collect())
    records = landed.where("record is not null")
    load_events(records.select("record.*", *[F.col("other")[name].alias(name) for name in new]), table_dir, as_of)
    return records.select("record.*").select(*EVENT_RECORD.names)


def load_boundary_features(spark: SparkSession, path: str, table_dir: str) -> DataFrame:
    """Load landed GeoJSON feature collections as a new version of the boundary table; return it.

    One row per feature; the geometry stays JSON text.  If a file can't be read, the load stops with
    an error that names it and the table stays as it was.
    """
    lists = readers.read_lists(spark, path, "features")
    feature = F.from_json("entry", "struct<properties:struct<shapeID:string,shapeName:string,shapeType:string,shapeGroup:string>,geometry:string>", readers.STRICT_JSON)
    rows = store.write_and_read(lists.select("source_file", "problem", F.explode_outer("entries").alias("entry")).select("source_file", "problem", feature.alias("feature")), f"{table_dir}_landed")
    _require_readable(rows)
    properties = {"shape_id": "shapeID", "shape_name": "shapeName", "shape_type": "shapeType", "shape_group": "shapeGroup"}
    table = rows.where("feature is not null").select(
        *[F.col(f"feature.properties.{p}").alias(c) for c, p in properties.items()],
        F.get_json_object("feature.geometry", "$.type").alias("geometry_type"), F.col("feature.geometry").alias("geometry_json"),
    )
    return store.write_and_read(table, table_dir)


def load_indicator_responses(spark: SparkSession, path: str, root: str) -> DataFrame:
    """Load landed answers of the annual indicator source; return the long table of their records.

    An answer is a JSON list of metadata and records.  If one has no records, the load stops with an
    error that names it, and nothing is written.  Otherwise the long table ``<root>/indicator_records``
    gets a new version, and the indicator store under ``root`` is built from it.
    """
    answers = readers.read_documents(spark, path, "array<string>")
    records = F.from_json(F.get("document", F.lit(1)), f"array<{INDICATOR_RECORD}>", readers.STRICT_JSON)
    answers = answers.select("source_file", "document", records.alias("records"))
    problem = F.when(F.col("document").isNull(), "not one valid JSON list").when(F.coalesce(F.size("records"), F.lit(0)) < 1, "no records").when(F.exists("records", lambda r: r.isNull()), "a record is no object")
    _require_readable(answers.select("source_file", problem.alias("problem")))
    r = answers.select(F.explode("records").alias("r"))
    long = r.select(
        F.col("r.date").alias("year"), F.col("r.countryiso3code").alias("country_code"), F.col("r.country.value").alias("country_name"),
        F.col("r.indicator.id").alias("indicator_code"), F.col("r.indicator.value").alias("indicator_name"), F.col("r.value").try_cast("double").alias("value"),
    )
    long = store.write_and_read(long, f"{root}/indicator_records")
    load_world_indicators(long, root)
    return long


def load_media_export(spark: SparkSession, path: str, table_dir: str) -> DataFrame:
    """Replace the table of daily media volume and tone by landed CSV exports; return it.

    A count or tone that is not a number becomes null.  The report ``<table_dir>_files`` has for each
    file its rows and how many counts and tones could not be read.
    """
    rows = readers.read_csv(spark, path, ["article_date", "topic", "article_count", "avg_tone"])
    typed = rows.withColumns({"count": F.col("article_count").try_cast("long"), "tone": F.col("avg_tone").try_cast("double")})
    bad = lambda text, value: (F.col(text).isNotNull() & F.col(value).isNull()).cast("int").alias(f"bad_{value}")
    landed = store.write_and_read(typed.select("source_file", "article_date", "topic", "count", "tone", bad("article_count", "count"), bad("avg_tone", "tone")), f"{table_dir}_landed")
    report = landed.groupBy("source_file").agg(F.count(F.lit(1)).alias("n_rows"), F.sum("bad_count").alias("unreadable_counts"), F.sum("bad_tone").alias("unreadable_tones"))
    store.write_version(report, f"{table_dir}_files")
    return store.write_and_read(landed.select("article_date", "topic", F.col("count").alias("article_count"), F.col("tone").alias("avg_tone")), table_dir)
