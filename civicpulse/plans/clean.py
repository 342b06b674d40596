"""Cleaned layer: events, search trends, media, monthly economics and resolved cause labels."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from civicpulse.functions.dates import iso_date, quarter_start
from civicpulse.functions.text import actor_category, crowd_size, lower_latin, plain_double
from civicpulse.operators.dedupe import latest_per_key
from civicpulse.sources import store
from civicpulse.sources.tables import Tables

VIOLENT_TYPES = ["Riots", "Violence against civilians", "Battles", "Explosions/Remote violence"]

# Newest-version order for event records: timestamp, then fatalities, then notes (nulls lowest).
EVENT_VERSION_ORDER = ["timestamp", "fatalities", "notes"]

CLEAN_EVENT_COLUMNS = [
    "event_id_cnty", "event_date", "year", "disorder_type", "event_type", "sub_event_type", "actor1",
    "inter1", "governorate_name", "location", "latitude", "longitude", "fatalities", "notes", "tags",
    "timestamp", "event_month", "event_quarter", "crowd_size_int", "has_fatalities", "is_violent",
    "is_peaceful_protest", "actor_category",
]

# Quarterly metric names and the monthly column each becomes.
ECON_METRICS = [
    ("gdp_growth", "gdp_growth_rate"),
    ("unemployment", "unemployment_rate"),
    ("youth_unemployment", "youth_unemployment_rate"),
    ("inflation_avg_qtr", "inflation_rate"),
]


def valid_events(raw: DataFrame) -> DataFrame:
    """Raw records passing the required-field rules (id, valid yyyy-MM-dd date, disorder type)."""
    return raw.where(
        F.col("event_id_cnty").isNotNull() & iso_date("event_date").isNotNull() & F.col("disorder_type").isNotNull()
    )


# Raw columns each cleaned column is computed from (the rest are copied under their own name).
CLEAN_SOURCES = {
    "event_date": ["event_date"], "event_month": ["event_date"], "event_quarter": ["event_date"],
    "governorate_name": ["admin1"], "crowd_size_int": ["tags"], "has_fatalities": ["fatalities"],
    "is_violent": ["event_type"], "is_peaceful_protest": ["event_type", "fatalities"], "actor_category": ["inter1"],
}


def newest_events(raw: DataFrame) -> DataFrame:
    """One raw record per event id: greatest timestamp, then fatalities, then notes."""
    return latest_per_key(raw, ["event_id_cnty"], EVENT_VERSION_ORDER)


def raw_columns_for(columns: list[str], extra: list[str] | None = None) -> list[str]:
    """Raw event columns needed to build the cleaned ``columns`` (plus raw ``extra`` columns)."""
    need = {"event_id_cnty", *EVENT_VERSION_ORDER, *(extra or [])}
    for c in columns:
        need.update(CLEAN_SOURCES.get(c, [c]))
    return sorted(need)


def clean_events(raw: DataFrame, extra: list[str] | None = None, columns: list[str] | None = None, unique: bool = False) -> DataFrame:
    """Cleaned event table (one row per event id) from raw event records.

    Invalid rows are dropped before the newest version is chosen, so a bad revision never hides
    a good older one.  Versions equal in (timestamp, fatalities, notes) are ordered by the rest
    of the kept record in column order, so the choice never depends on input order.

    ``columns`` names the cleaned columns a report needs (default: all).  Only their raw sources
    are read and carried through the per-event shuffle, so the Parquet scan is pruned to them;
    versions tied on the version order are then told apart by those columns alone.

    ``unique`` says that ``raw`` has one record per event, as the event store has, so that none need comparing.
    """
    if columns is not None:
        keep = set(raw_columns_for(columns, extra))
        raw = raw.select(*[c for c in raw.columns if c in keep or c in ("event_date", "disorder_type")])
    newest = valid_events(raw) if unique else newest_events(valid_events(raw))
    d = iso_date("event_date")
    fat = F.coalesce(F.col("fatalities"), F.lit(0)).cast("long")
    exprs = {
        "event_id_cnty": F.col("event_id_cnty"),
        "event_date": d,
        "year": F.col("year"), "disorder_type": F.col("disorder_type"), "event_type": F.col("event_type"),
        "sub_event_type": F.col("sub_event_type"), "actor1": F.col("actor1"), "inter1": F.col("inter1"),
        "governorate_name": F.col("admin1"),
        "location": F.col("location"),
        "latitude": plain_double("latitude"),
        "longitude": plain_double("longitude"),
        "fatalities": fat,
        "notes": F.col("notes"), "tags": F.col("tags"), "timestamp": F.col("timestamp"),
        "event_month": F.month(d),
        "event_quarter": F.quarter(d),
        "crowd_size_int": crowd_size("tags"),
        "has_fatalities": fat > 0,
        "is_violent": F.col("event_type").isin(VIOLENT_TYPES),
        "is_peaceful_protest": (F.col("event_type") == "Protests") & (fat == 0),
        "actor_category": actor_category("inter1"),
    }
    wanted = CLEAN_EVENT_COLUMNS if columns is None else columns
    return newest.select(
        *[exprs[c].alias(c) for c in wanted],
        *[c for c in (extra or []) if c not in exprs and c not in wanted and c != "admin1"],
    )


def crowd_size_table(raw: DataFrame) -> DataFrame:
    """Crowd size estimate for every distinct crowd tag (null included)."""
    return raw.select("tags").distinct().select("tags", crowd_size("tags").alias("crowd_size_int"))


def actor_category_table(raw: DataFrame) -> DataFrame:
    """Actor category and row count for every distinct primary actor code (null included)."""
    return raw.groupBy("inter1").agg(F.count(F.lit(1)).alias("n_rows")).select(
        "inter1", actor_category("inter1").alias("actor_category"), "n_rows"
    )


def clean_search_trends(raw: DataFrame) -> DataFrame:
    """One point per (geography, week, trimmed term): the newest fetch, then the highest score."""
    t = raw.select(
        "geography", "event_date", lower_latin(F.trim("search_term")).alias("search_term"), "search_theme",
        "search_language", "date_label", "timestamp", "trend_score", "trend_value_display",
    ).where(F.col("event_date").isNotNull() & F.col("search_term").isNotNull() & F.col("trend_score").isNotNull())
    newest = latest_per_key(t, ["geography", "event_date", "search_term"], ["timestamp", "trend_score"])
    return newest.select(
        "geography", F.col("event_date").cast("date").alias("event_date"), "search_term", "search_theme",
        "search_language", "date_label", F.timestamp_seconds("timestamp").alias("timestamp_datetime"),
        "trend_score", "trend_value_display",
    )


def national_trends(clean_trends: DataFrame) -> DataFrame:
    """Cleaned national ('VL') points."""
    return clean_trends.where(F.col("geography") == "VL")


def clean_media_topics(raw: DataFrame) -> DataFrame:
    """Daily media rows with a DATE key; rows without a valid date or a topic are dropped (copies kept)."""
    d = iso_date(F.substring(F.col("article_date").cast("string"), 1, 10))
    return raw.select(d.alias("article_date"), "topic", "article_count", "avg_tone").where(
        F.col("article_date").isNotNull() & F.col("topic").isNotNull()
    )


def econ_monthly(raw: DataFrame) -> DataFrame:
    """Quarterly metrics (long, text values) -> three monthly rows per quarter, gaps forward-filled.

    The quarterly table is small and fixed in size, so the fill runs as one ordered window.
    """
    from civicpulse.operators.windows import forward_fill

    vals = raw.select(
        F.trim("year").try_cast("int").alias("y"),
        F.regexp_extract(F.trim("quarter"), r"^[Qq]([1-4])$", 1).try_cast("int").alias("q"),
        F.trim("metric").alias("metric"),
        F.trim("value").try_cast("double").alias("v"),
    ).where(F.col("v").isNotNull() & F.col("y").isNotNull() & F.col("q").isNotNull())
    quarterly = vals.groupBy("y", "q").agg(
        *[F.max(F.when(F.col("metric") == m, F.col("v"))).alias(c) for m, c in ECON_METRICS]
    )
    cols = [c for _, c in ECON_METRICS]
    quarterly = quarterly.where(F.greatest(*[F.col(c).isNotNull().cast("int") for c in cols]) == 1)
    flagged = quarterly.withColumn("has_forward_filled_values", F.greatest(*[F.col(c).isNull() for c in cols]))
    filled = forward_fill(flagged, ["y", "q"], cols)
    months = filled.select("*", F.explode(F.sequence(F.lit(1), F.lit(3))).alias("month_of_quarter"))
    return months.select(
        F.add_months(quarter_start(F.col("y"), F.col("q")), F.col("month_of_quarter") - 1).alias("event_month"),
        *cols,
        F.format_string("%d Q%d", F.col("y"), F.col("q")).alias("source_quarter"),
        F.lit("quarterly_repeated").alias("data_granularity"),
        "has_forward_filled_values",
        F.col("month_of_quarter").cast("int").alias("month_of_quarter"),
    )


def event_cause_labels(labels: DataFrame) -> DataFrame:
    """One broad and one fine cause per labelled event: the latest label (ties: greatest label_id)."""
    return labels.groupBy("event_id_cnty").agg(
        F.max(F.struct("labeled_at", "label_id", "primary_cause", "specific_cause")).alias("_v"),
        F.count(F.lit(1)).alias("n_labels"),
        (F.min("primary_cause") != F.max("primary_cause")).alias("disagreement"),
    ).select(
        "event_id_cnty",
        F.col("_v.primary_cause").alias("primary_cause"),
        F.col("_v.specific_cause").alias("specific_cause"),
        "n_labels",
        F.coalesce(F.col("disagreement"), F.lit(False)).alias("disagreement"),
    )


def quarantine_bad_events(raw: DataFrame) -> DataFrame:
    """Raw rows that the cleaned table rejects, each with the first failing rule."""
    reason = (
        F.when(F.col("event_id_cnty").isNull(), "null_id")
        .when(iso_date("event_date").isNull(), "bad_date")
        .when(F.col("disorder_type").isNull(), "null_disorder_type")
    )
    return raw.select("event_id_cnty", "event_date", "disorder_type", "timestamp", reason.alias("reason")).where(
        F.col("reason").isNotNull()
    )


# ---------------------------------------------------------------- jobs (spark, base_dir)

def clean_events_job(spark: SparkSession, base_dir: str) -> DataFrame:
    """Build and store the cleaned event table; return the stored table."""
    out = clean_events(Tables(spark, base_dir).conflict_events).select(*CLEAN_EVENT_COLUMNS)
    return store.write_and_read(out, f"{store.fresh_root(spark, 'clean')}/clean_events")


def crowd_size_job(spark: SparkSession, base_dir: str) -> DataFrame:
    return crowd_size_table(Tables(spark, base_dir).conflict_events)


def actor_category_job(spark: SparkSession, base_dir: str) -> DataFrame:
    return actor_category_table(Tables(spark, base_dir).conflict_events)


def clean_search_trends_job(spark: SparkSession, base_dir: str) -> DataFrame:
    """Build and store the cleaned search-interest table; return the stored table."""
    out = clean_search_trends(Tables(spark, base_dir).search_trends)
    return store.write_and_read(out, f"{store.fresh_root(spark, 'clean')}/clean_search_trends")


def clean_media_topics_job(spark: SparkSession, base_dir: str) -> DataFrame:
    return clean_media_topics(Tables(spark, base_dir).media_topics)


def econ_monthly_job(spark: SparkSession, base_dir: str) -> DataFrame:
    return econ_monthly(Tables(spark, base_dir).econ_quarterly)


def event_cause_labels_job(spark: SparkSession, base_dir: str) -> DataFrame:
    return event_cause_labels(Tables(spark, base_dir).event_labels)


def quarantine_bad_events_job(spark: SparkSession, base_dir: str) -> DataFrame:
    """Write the quarantine table and return it; a per-reason count is stored beside it."""
    root = store.fresh_root(spark, "quarantine")
    q = store.write_and_read(quarantine_bad_events(Tables(spark, base_dir).conflict_events), f"{root}/quarantine")
    store.write_version(q.groupBy("reason").count(), f"{root}/quarantine_counts")
    return q
