"""Readers for landed source files: JSON documents, CSV exports and media timelines.

Source fetchers land each API response as one file.  A landed JSON file is read whole (one row and one
task per file) by Spark's streaming JSON parser, so its size is bounded by memory only.  The number of
files, and of tasks, grows with the data.  Readers never skip a file: one that can't be read comes back
as a row that names the problem.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from civicpulse.functions.json import parse_json

STRICT_JSON = {"allowSingleQuotes": "false", "allowNonNumericNumbers": "false"}
CSV_COLUMNS = 64


def empty_files(spark: SparkSession, path: str) -> list[str]:
    """Files of no bytes under ``path``, which Spark's readers pass over."""
    root = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(path)
    fs = root.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    found = [f for place in fs.globStatus(root) or [] for f in fs.listStatus(place.getPath())]
    return [f.getPath().toString() for f in found if f.isFile() and f.getLen() == 0 and f.getPath().getName()[0] not in "_."]


def read_documents(spark: SparkSession, path: str, shape: str) -> DataFrame:
    """(source_file, document) for every JSON file under ``path`` (a file, a folder or a glob).

    ``shape`` is the Spark type to read a document as.  The document is null unless the file holds
    exactly one, valid to its end: put in brackets, anything before or after it breaks the list.
    """
    files = spark.read.text(path, wholetext=True).select(F.col("_metadata.file_path").alias("source_file"), F.regexp_replace("value", "^\uFEFF", "").alias("body"))
    listed = files.select("source_file", F.from_json(F.concat(F.lit("["), "body", F.lit("]")), f"array<{shape}>", STRICT_JSON).alias("listed"))
    documents = listed.select("source_file", F.when(F.size("listed") == 1, F.get("listed", F.lit(0))).alias("document"))
    empty = empty_files(spark, path)
    return documents.unionByName(spark.createDataFrame([(f, None) for f in empty], documents.schema)) if empty else documents


def read_lists(spark: SparkSession, path: str, field: str) -> DataFrame:
    """(source_file, problem, entries) for JSON files that hold a list of objects under ``field``.

    ``entries`` has each object as JSON text.  A file that isn't valid JSON, has no such list or has an
    entry that is no object gives a ``problem`` and no entries: a file is read whole or not at all.
    """
    listed = read_documents(spark, path, f"struct<`{field}`:array<string>>").select("source_file", "document", F.col(f"document.`{field}`").alias("entries"))
    problem = (
        F.when(F.col("document").isNull(), "not one valid JSON object")
        .when(F.col("entries").isNull(), f'no list "{field}"')
        .when(F.exists("entries", lambda e: e.isNull() | ~e.startswith("{")), f'an entry of "{field}" is no object')
    )
    return listed.select("source_file", problem.alias("problem"), "entries").withColumn("entries", F.when(F.col("problem").isNull(), F.col("entries")))


def typed_records(lists: DataFrame, schema: T.StructType) -> DataFrame:
    """One row per entry of ``read_lists``: (source_file, problem, record, other, n_unreadable).

    ``record`` has the fields of ``schema``; one that is missing, or whose value doesn't fit its type, is
    null, and ``n_unreadable`` counts the latter.  ``other`` maps any further fields to their text.  A
    file without entries keeps one row with a null record.
    """
    rows = lists.select("source_file", "problem", F.explode_outer("entries").alias("entry"))
    rows = rows.select("source_file", "problem", F.from_json("entry", "map<string,string>", STRICT_JSON).alias("fields"))
    value = {f.name: F.col("fields")[f.name] for f in schema.fields}
    typed = {f.name: value[f.name].try_cast(f.dataType) for f in schema.fields}
    unreadable = sum((F.when(value[n].isNotNull() & typed[n].isNull(), 1).otherwise(0) for n in value), F.lit(0))
    return rows.select(
        "source_file", "problem", F.when(F.col("fields").isNotNull(), F.struct(*[c.alias(n) for n, c in typed.items()])).alias("record"),
        F.map_filter("fields", lambda k, _: ~k.isin(list(value))).alias("other"), unreadable.cast("long").alias("n_unreadable"),
    )


def read_csv(spark: SparkSession, path: str, columns: list[str]) -> DataFrame:
    """(source_file, *columns) from CSV files, all as text, each file by its own header line.

    The order of a file's columns is free; further ones are ignored, and one that its header lacks is
    null.  Quoted fields may hold commas, doubled quotes and line breaks, so each file is read by one
    task.  An empty field is null.  Files may have up to ``CSV_COLUMNS`` columns.
    """
    names = [f"c{i}" for i in range(CSV_COLUMNS)]
    reader = spark.read.schema(", ".join(f"{n} string" for n in names)).options(header=False, multiLine=True, escape='"', encoding="UTF-8")
    rows = reader.csv(path).select(F.col("_metadata.file_path").alias("source_file"), F.array(*names).alias("cells"), F.monotonically_increasing_id().alias("place"))
    headers = rows.groupBy("source_file").agg(F.min_by("cells", "place").alias("header"))
    header = F.transform("header", lambda c: F.trim(F.regexp_replace(c, "^\uFEFF", "")))
    found = rows.join(headers, "source_file").where(~F.col("cells").eqNullSafe(F.col("header"))).withColumn("header", header)
    cell = lambda name: F.get("cells", F.coalesce(F.array_position("header", name), F.lit(0)).cast("int") - 1)
    return found.select("source_file", *[F.when(cell(c) != "", cell(c)).alias(c) for c in columns])


def flatten_volume_timeline(payloads: DataFrame, payload_col: str = "payload", keep: list[str] | None = None) -> DataFrame:
    """Media volume timelines -> one row per (series, date) point with the article volume.

    A payload is ``{"timeline": [{"series": ..., "data": [{"date": "YYYYMMDDTHHMMSSZ", "value": x}]}]}``;
    ``keep`` columns of the payload table (such as the search term) are carried to every point.
    Points without a parsable date are skipped.
    """
    keep = keep or []
    series = F.try_variant_get(parse_json(payload_col), "$.timeline",
                               "array<struct<series:string,data:array<struct<date:string,value:double>>>>")
    s = payloads.select(*keep, F.explode(series).alias("s"))
    pts = s.select(*keep, F.col("s.series").alias("series"), F.explode("s.data").alias("pt"))
    day = F.try_to_date(F.substring(F.col("pt.date"), 1, 8), "yyyyMMdd")
    return pts.select(*keep, "series", day.alias("article_date"), F.col("pt.value").alias("article_volume")).where(
        F.col("article_date").isNotNull())
