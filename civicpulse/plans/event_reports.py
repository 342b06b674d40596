"""Descriptive reports over the cleaned event table."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from civicpulse.functions.dates import month_start
from civicpulse.operators.aggregates import numeric_summary, rank_top, sorted_joined, with_share
from civicpulse.operators.spine import day_spine
from civicpulse.plans.clean import clean_events
from civicpulse.sources.tables import Tables

# Fatality ranges: label, lowest and highest count (None = open-ended).
FATALITY_BUCKETS = [("0", 0, 0), ("1", 1, 1), ("2-5", 2, 5), ("6-10", 6, 10), ("11+", 11, None)]


def _events(spark: SparkSession, base_dir: str, columns: list[str] | None = None) -> DataFrame:
    return clean_events(Tables(spark, base_dir).conflict_events, columns=columns)


def yearly_event_summary(ev: DataFrame) -> DataFrame:
    """Per-year totals with the previous calendar year's count and the YoY change in percent."""
    y = ev.groupBy(F.year("event_date").alias("year")).agg(
        F.count(F.lit(1)).alias("total_events"),
        F.sum("fatalities").alias("total_fatalities"),
        F.count(F.when(F.col("event_type") == "Protests", 1)).alias("protests"),
        F.avg("fatalities").alias("avg_fatalities_per_event"),
        F.avg("crowd_size_int").alias("avg_crowd_size"),
    )
    prev = y.select((F.col("year") + 1).alias("year"), F.col("total_events").alias("prev_year_events"))
    out = y.join(prev, "year", "left")
    return out.select(
        F.col("year").cast("int"), "total_events", "total_fatalities", "protests",
        F.col("avg_fatalities_per_event").cast("double"), F.col("avg_crowd_size").cast("double"),
        "prev_year_events",
        (100.0 * (F.col("total_events") - F.col("prev_year_events")) / F.col("prev_year_events")).alias("yoy_pct"),
    )


def governorate_share(ev: DataFrame) -> DataFrame:
    g = ev.groupBy("governorate_name").agg(
        F.count(F.lit(1)).alias("n_events"),
        F.sum("fatalities").alias("total_fatalities"),
        F.count_distinct("location").alias("n_locations"),
    )
    return with_share(g, "n_events").orderBy(F.desc("n_events"), "governorate_name")


def event_type_distribution(ev: DataFrame) -> DataFrame:
    g = ev.groupBy("event_type", "sub_event_type").agg(
        F.count(F.lit(1)).alias("n_events"), F.sum("fatalities").alias("total_fatalities")
    )
    return with_share(g, "n_events")


def top_locations(ev: DataFrame, k: int = 20) -> DataFrame:
    g = ev.where(F.col("location").isNotNull()).groupBy("location").agg(
        F.count(F.lit(1)).alias("n_events"),
        F.sum("fatalities").alias("total_fatalities"),
        sorted_joined("governorate_name").alias("governorates"),
        sorted_joined("event_type").alias("event_types"),
    )
    return rank_top(g, [F.desc("n_events"), F.asc("location")], k)


def top_actors(ev: DataFrame, k: int = 15) -> DataFrame:
    g = ev.where(F.col("actor1").isNotNull()).groupBy("actor1").agg(
        F.count(F.lit(1)).alias("n_events"),
        F.sum("fatalities").alias("total_fatalities"),
        sorted_joined("actor_category").alias("actor_categories"),
    )
    return rank_top(g, [F.desc("n_events"), F.asc("actor1")], k)


def fatality_bucket(col: str = "fatalities"):
    c = F.col(col)
    expr = None
    for label, lo, hi in FATALITY_BUCKETS:
        cond = (c >= lo) if hi is None else c.between(lo, hi)
        expr = F.when(cond, label) if expr is None else expr.when(cond, label)
    return expr


def fatality_buckets(ev: DataFrame) -> DataFrame:
    g = ev.groupBy(fatality_bucket().alias("bucket")).agg(F.count(F.lit(1)).alias("n_events"))
    return with_share(g.where(F.col("bucket").isNotNull()), "n_events")


def interaction_counts(ev: DataFrame) -> DataFrame:
    g = ev.groupBy("interaction").agg(F.count(F.lit(1)).alias("n_events"), F.sum("fatalities").alias("total_fatalities"))
    return with_share(g, "n_events")


def event_grid_density(ev: DataFrame) -> DataFrame:
    """Counts on a 0.1-degree grid; Spark's ``round`` rounds half away from zero (HALF_UP on decimals)."""
    v = ev.where(
        F.col("latitude").isNotNull() & F.col("longitude").isNotNull()
        & (F.col("latitude") != 0) & (F.col("longitude") != 0)
    )
    return v.groupBy(
        F.round(F.col("latitude").cast("decimal(38,18)"), 1).cast("double").alias("lat_bin"),
        F.round(F.col("longitude").cast("decimal(38,18)"), 1).cast("double").alias("lon_bin"),
    ).agg(F.count(F.lit(1)).alias("n_events"), F.sum("fatalities").alias("total_fatalities"))


def monthly_event_counts(ev: DataFrame) -> DataFrame:
    return ev.groupBy(month_start("event_date").alias("month"), "disorder_type").agg(
        F.count(F.lit(1)).alias("n_events"),
        F.sum("fatalities").alias("total_fatalities"),
        F.count_distinct("governorate_name").alias("n_governorates"),
    )


def event_flags_summary(ev: DataFrame) -> DataFrame:
    return ev.groupBy(F.year("event_date").cast("int").alias("year")).agg(
        F.count(F.lit(1)).alias("total_events"),
        F.count(F.when(F.col("is_violent"), 1)).alias("violent_events"),
        F.count(F.when(F.col("is_peaceful_protest"), 1)).alias("peaceful_protests"),
        F.count(F.when(F.col("has_fatalities"), 1)).alias("fatal_events"),
        F.sum("fatalities").alias("total_fatalities"),
    )


def daily_event_summary(ev: DataFrame) -> DataFrame:
    """Dense daily fact: days without events carry zeros and empty lists."""
    daily = ev.groupBy("event_date").agg(
        F.count(F.lit(1)).alias("n_events"),
        F.sum("fatalities").alias("total_fatalities"),
        F.array_sort(F.collect_set("event_type")).alias("event_types"),
        F.array_sort(F.collect_set("governorate_name")).alias("governorates"),
    )
    spine = day_spine(daily, "event_date", "event_date")
    out = spine.join(daily, "event_date", "left")
    empty = F.array().cast("array<string>")
    return out.select(
        "event_date",
        F.coalesce("n_events", F.lit(0)).cast("long").alias("n_events"),
        F.coalesce("total_fatalities", F.lit(0)).cast("long").alias("total_fatalities"),
        F.coalesce("event_types", empty).alias("event_types"),
        F.coalesce("governorates", empty).alias("governorates"),
    )


def date_dimension(ev: DataFrame) -> DataFrame:
    """One row per day of the event span with calendar attributes (weekend = Friday, Saturday)."""
    spine = day_spine(ev.select("event_date"), "event_date", "date")
    d = F.col("date")
    dow = F.dayofweek(d)
    return spine.select(
        d,
        F.year(d).alias("year"), F.quarter(d).alias("quarter"), F.month(d).alias("month"),
        dow.alias("day_of_week"),
        F.date_sub(d, dow - 1).alias("week_start_date"),
        F.trunc(d, "month").alias("month_start"),
        F.weekofyear(d).alias("iso_week"),
        dow.isin(6, 7).alias("is_weekend"),
    )


def governorate_event_clusters(ev: DataFrame, min_events: int = 3, days: int = 7) -> DataFrame:
    """Governorate-days closing a ``days``-day window with at least ``min_events`` events.

    Events are first counted per (governorate, day); the range window then runs per governorate
    over day rows only, so its size is bounded by the calendar, not by the event count.
    """
    daily = ev.where(F.col("governorate_name").isNotNull()).groupBy("governorate_name", "event_date").agg(
        F.count(F.lit(1)).alias("day_events")
    )
    w = (
        Window.partitionBy("governorate_name")
        .orderBy(F.unix_date("event_date"))
        .rangeBetween(-(days - 1), 0)
    )
    out = daily.select("governorate_name", "event_date", F.sum("day_events").over(w).alias("window_events"), "day_events")
    return out.where(F.col("window_events") >= min_events).select(
        "governorate_name", "event_date", F.col("window_events").cast("long"), F.col("day_events").cast("long")
    )


def governorate_hotspots_monthly(ev: DataFrame, top: int = 3) -> DataFrame:
    """Monthly events per governorate, ranked within the month, with the previous month's count.

    Counts are aggregated per (month, governorate) first; the ranking window then partitions by
    month over those few rows, and the previous month comes from a join of the aggregate with
    itself shifted one month (a month without events in a governorate counts as 0).  Ties share
    a rank (dense ranking); ``is_hotspot`` marks ranks up to ``top``.
    """
    g = ev.where(F.col("governorate_name").isNotNull()).groupBy(
        month_start("event_date").alias("month"), "governorate_name"
    ).agg(F.count(F.lit(1)).alias("n_events"), F.sum("fatalities").alias("total_fatalities"))
    prev = g.select(F.add_months("month", 1).alias("month"), "governorate_name",
                    F.col("n_events").alias("prev_month_events"))
    w = Window.partitionBy("month")
    rank = F.dense_rank().over(w.orderBy(F.desc("n_events"))).cast("int")
    out = g.join(prev, ["month", "governorate_name"], "left").select(
        "month", "governorate_name", "n_events", F.col("total_fatalities").cast("long"),
        (100.0 * F.col("n_events") / F.sum("n_events").over(w)).alias("pct_of_month_events"),
        rank.alias("rank_in_month"),
        F.coalesce("prev_month_events", F.lit(0)).alias("prev_month_events"),
    )
    return out.withColumn("change_vs_prev_month", F.col("n_events") - F.col("prev_month_events")).withColumn(
        "is_hotspot", F.col("rank_in_month") <= top)


# Numeric columns of the cleaned event table that the summary describes.
SUMMARY_COLUMNS = ["fatalities", "crowd_size_int", "latitude", "longitude"]


def event_numeric_summary(ev: DataFrame) -> DataFrame:
    """count, mean, stddev, min, approximate quartiles and max of the numeric event columns."""
    return numeric_summary(ev, SUMMARY_COLUMNS)


def approx_distinct_actors(ev: DataFrame, rsd: float = 0.02) -> DataFrame:
    """HyperLogLog++ distinct counts (relative standard deviation ``rsd``) per governorate and year."""
    return ev.groupBy("governorate_name", F.year("event_date").cast("int").alias("year")).agg(
        F.count(F.lit(1)).alias("n_events"),
        F.approx_count_distinct("actor1", rsd).alias("approx_actors"),
        F.approx_count_distinct("location", rsd).alias("approx_locations"),
    )


def approx_fatality_quantiles(ev: DataFrame, accuracy: int = 10000) -> DataFrame:
    """Greenwald-Khanna quantile sketches per event type (rank error about 1/accuracy)."""
    q = F.percentile_approx("fatalities", [0.5, 0.9, 0.99], accuracy)
    cq = F.percentile_approx("crowd_size_int", [0.5, 0.9], accuracy)
    g = ev.groupBy("event_type").agg(F.count(F.lit(1)).alias("n_events"), q.alias("fq"), cq.alias("cq"))
    return g.select(
        "event_type", "n_events",
        F.col("fq")[0].cast("long").alias("p50"), F.col("fq")[1].cast("long").alias("p90"),
        F.col("fq")[2].cast("long").alias("p99"),
        F.col("cq")[0].cast("int").alias("crowd_p50"), F.col("cq")[1].cast("int").alias("crowd_p90"),
    )


def fatality_outliers(ev: DataFrame, max_value: int = 1000) -> DataFrame:
    return ev.where(F.col("fatalities") > max_value).select(
        "event_id_cnty", "event_date", "event_type", "governorate_name", "fatalities"
    )


# Country bounding box: latitude 29.2..33.4, longitude 34.9..39.3 (inclusive).
COUNTRY_BOX = (29.2, 33.4, 34.9, 39.3)


def coordinate_box_violations(ev: DataFrame, box=COUNTRY_BOX) -> DataFrame:
    lat_lo, lat_hi, lon_lo, lon_hi = box
    v = ev.where(F.col("latitude").isNotNull() & F.col("longitude").isNotNull())
    inside = F.col("latitude").between(lat_lo, lat_hi) & F.col("longitude").between(lon_lo, lon_hi)
    return v.where(~inside).groupBy("latitude", "longitude").agg(F.count(F.lit(1)).alias("n_events"))


# ---------------------------------------------------------------- jobs (spark, base_dir)

def _job(fn, columns: list[str]):
    """Job reading only the cleaned ``columns`` that ``fn`` uses (the scan is pruned to their sources)."""
    def run(spark: SparkSession, base_dir: str) -> DataFrame:
        return fn(_events(spark, base_dir, columns))

    run.__name__ = f"{fn.__name__}_job"
    run.__doc__ = fn.__doc__
    return run


yearly_event_summary_job = _job(yearly_event_summary, ["event_date", "fatalities", "event_type", "crowd_size_int"])
governorate_share_job = _job(governorate_share, ["governorate_name", "fatalities", "location"])
event_type_distribution_job = _job(event_type_distribution, ["event_type", "sub_event_type", "fatalities"])
top_locations_job = _job(top_locations, ["location", "fatalities", "governorate_name", "event_type"])
top_actors_job = _job(top_actors, ["actor1", "fatalities", "actor_category"])
fatality_buckets_job = _job(fatality_buckets, ["fatalities"])
event_grid_density_job = _job(event_grid_density, ["latitude", "longitude", "fatalities"])
monthly_event_counts_job = _job(monthly_event_counts,
    ["event_date", "disorder_type", "fatalities", "governorate_name"])
event_flags_summary_job = _job(event_flags_summary,
    ["event_date", "is_violent", "is_peaceful_protest", "has_fatalities", "fatalities"])
daily_event_summary_job = _job(daily_event_summary, ["event_date", "fatalities", "event_type", "governorate_name"])
date_dimension_job = _job(date_dimension, ["event_date"])
governorate_event_clusters_job = _job(governorate_event_clusters, ["governorate_name", "event_date"])
governorate_hotspots_monthly_job = _job(governorate_hotspots_monthly,
    ["governorate_name", "event_date", "fatalities"])
approx_distinct_actors_job = _job(approx_distinct_actors, ["governorate_name", "event_date", "actor1", "location"])
approx_fatality_quantiles_job = _job(approx_fatality_quantiles, ["event_type", "fatalities", "crowd_size_int"])
fatality_outliers_job = _job(fatality_outliers,
    ["event_id_cnty", "event_date", "event_type", "governorate_name", "fatalities"])
coordinate_box_violations_job = _job(coordinate_box_violations, ["latitude", "longitude"])
event_numeric_summary_job = _job(event_numeric_summary, SUMMARY_COLUMNS)


def interaction_counts_job(spark: SparkSession, base_dir: str) -> DataFrame:
    ev = clean_events(Tables(spark, base_dir).conflict_events, extra=["interaction"], columns=["fatalities"])
    return interaction_counts(ev)
