"""Weekly indicator table (Sunday-start weeks) and the reports built on it."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from civicpulse.functions.dates import month_start, week_start_sunday
from civicpulse.functions.text import lower_latin
from civicpulse.operators.aggregates import top_bottom
from civicpulse.plans.clean import clean_events, clean_media_topics, clean_search_trends, econ_monthly, national_trends
from civicpulse.sources import store
from civicpulse.sources.tables import Tables

WEEKLY_START = "2020-01-01"

# Cleaned event columns the weekly table reads.
WEEKLY_EVENT_COLUMNS = ["event_date", "fatalities", "disorder_type", "event_type", "governorate_name"]

# Search terms whose interest makes up the economic search intensity of a week.
ECONOMIC_TERMS = ["unemployment", "inflation", "economy", "prices"]

WEEKLY_COLUMNS = [
    "week_start_date", "year", "week", "media_topic_count", "total_articles", "avg_media_tone", "min_tone",
    "max_tone", "search_terms_count", "avg_trend_score", "max_trend_score", "economic_search_intensity",
    "total_events", "total_fatalities", "demonstrations_count", "political_violence_count", "strategic_dev_count",
    "protests_count", "riots_count", "affected_governorates",
]


def weekly_indicators(events: DataFrame, media: DataFrame, trends: DataFrame, start: str = WEEKLY_START) -> DataFrame:
    """One row per Sunday-start week holding a cleaned event dated on or after ``start``.

    ``events``, ``media`` and ``trends`` are the cleaned tables (``trends`` national points).
    Each source is reduced to one row per week before the joins, so the joins only ever see
    a few hundred rows per decade and Spark broadcasts them.
    """
    since = F.lit(start).cast("date")
    ev = events.where(F.col("event_date") >= since).groupBy(week_start_sunday("event_date").alias("week_start_date")).agg(
        F.count(F.lit(1)).alias("total_events"),
        F.sum("fatalities").alias("total_fatalities"),
        F.count(F.when(F.col("disorder_type") == "Demonstrations", 1)).alias("demonstrations_count"),
        F.count(F.when(F.col("disorder_type") == "Political violence", 1)).alias("political_violence_count"),
        F.count(F.when(F.col("disorder_type") == "Strategic developments", 1)).alias("strategic_dev_count"),
        F.count(F.when(F.col("event_type") == "Protests", 1)).alias("protests_count"),
        F.count(F.when(F.col("event_type") == "Riots", 1)).alias("riots_count"),
        F.count_distinct("governorate_name").alias("affected_governorates"),
    )
    md = media.where(F.col("article_date") >= since).groupBy(week_start_sunday("article_date").alias("week_start_date")).agg(
        F.count_distinct("topic").alias("media_topic_count"),
        F.sum("article_count").alias("total_articles"),
        F.avg("avg_tone").alias("avg_media_tone"),
        F.min("avg_tone").alias("min_tone"),
        F.max("avg_tone").alias("max_tone"),
    )
    tr = trends.where(F.col("event_date") >= since).groupBy(week_start_sunday("event_date").alias("week_start_date")).agg(
        F.count_distinct("search_term").alias("search_terms_count"),
        F.avg("trend_score").alias("avg_trend_score"),
        F.max("trend_score").alias("max_trend_score"),
        F.avg(F.when(F.col("search_term").isin(ECONOMIC_TERMS), F.col("trend_score")).otherwise(0)).alias(
            "economic_search_intensity"
        ),
    )
    out = ev.join(md, "week_start_date", "left").join(tr, "week_start_date", "left")
    zero = F.lit(0).cast("long")
    w = F.col("week_start_date")
    return out.select(
        w, F.year(w).alias("year"), F.weekofyear(w).alias("week"),
        F.coalesce("media_topic_count", zero).alias("media_topic_count"),
        F.coalesce("total_articles", zero).cast("long").alias("total_articles"),
        "avg_media_tone", "min_tone", "max_tone",
        F.coalesce("search_terms_count", zero).alias("search_terms_count"),
        F.col("avg_trend_score").cast("double"), F.col("max_trend_score").cast("long"),
        F.col("economic_search_intensity").cast("double"),
        "total_events", F.coalesce("total_fatalities", zero).alias("total_fatalities"),
        "demonstrations_count", "political_violence_count", "strategic_dev_count", "protests_count",
        "riots_count", "affected_governorates",
    )


def weekly_from_raw(t: Tables) -> DataFrame:
    return weekly_indicators(
        clean_events(t.conflict_events, columns=WEEKLY_EVENT_COLUMNS), clean_media_topics(t.media_topics),
        national_trends(clean_search_trends(t.search_trends)),
    )


def recent_vs_prior_weeks(weekly: DataFrame, as_of: str, n_weeks: int = 12, tol_pct: float = 20.0) -> DataFrame:
    """Latest ``n_weeks`` weeks against the ``n_weeks`` before them, per measure, with a trend label."""
    a = F.lit(as_of).cast("date")
    span = 7 * n_weeks
    d = F.col("week_start_date")
    recent = (d > F.date_sub(a, span)) & (d <= a)
    prior = (d > F.date_sub(a, 2 * span)) & (d <= F.date_sub(a, span))
    measures = ["total_events", "avg_trend_score", "total_articles", "avg_media_tone"]
    wide = weekly.agg(*[
        x for m in measures for x in (
            F.avg(F.when(recent, F.col(m))).alias(f"r_{m}"), F.avg(F.when(prior, F.col(m))).alias(f"p_{m}")
        )
    ])
    rows = F.array(*[
        F.struct(F.lit(m).alias("measure"), F.col(f"r_{m}").cast("double").alias("recent_avg"),
                 F.col(f"p_{m}").cast("double").alias("prior_avg"))
        for m in measures
    ])
    out = wide.select(F.inline(rows))
    change = F.when(F.col("prior_avg").isNotNull() & (F.col("prior_avg") != 0),
                    100.0 * (F.col("recent_avg") - F.col("prior_avg")) / F.abs(F.col("prior_avg")))
    out = out.withColumn("change_pct", change)
    trend = (
        F.when(F.col("change_pct").isNull(), None)
        .when(F.col("change_pct") > tol_pct, "rising")
        .when(F.col("change_pct") < -tol_pct, "declining")
        .otherwise("stable")
    )
    return out.withColumn("trend", trend)


def stress_vs_media(weekly: DataFrame, since_year: int = 2020) -> DataFrame:
    """Months classed 'High Stress' (events > 10 or economic search > 20) or 'Normal', compared on media."""
    m = weekly.where(F.col("year") >= since_year).groupBy(month_start("week_start_date").alias("month")).agg(
        F.avg("total_articles").alias("avg_articles"),
        F.avg("avg_media_tone").alias("avg_tone"),
        F.sum("total_events").alias("total_events"),
        F.avg("economic_search_intensity").alias("economic_search"),
    )
    level = F.when((F.col("total_events") > 10) | F.coalesce(F.col("economic_search") > 20, F.lit(False)), "High Stress").otherwise("Normal")
    return m.groupBy(level.alias("stress_level")).agg(
        F.count(F.lit(1)).alias("months_count"),
        F.avg("avg_articles").cast("double").alias("avg_articles_per_week"),
        F.avg("avg_tone").cast("double").alias("avg_media_tone"),
        F.avg("total_events").cast("double").alias("avg_events_per_month"),
        F.avg("economic_search").cast("double").alias("avg_economic_search_intensity"),
    )


def weekly_alerts(weekly: DataFrame) -> DataFrame:
    """Alert flags per week against the calendar-previous week (joined on week - 7 days)."""
    prev = weekly.select(
        F.date_add("week_start_date", 7).alias("week_start_date"),
        F.col("total_events").alias("prev_events"), F.col("avg_trend_score").alias("prev_score"),
    )
    j = weekly.join(prev, "week_start_date", "left")
    f = F.coalesce
    no = F.lit(False)
    flags = j.select(
        "week_start_date",
        f((F.col("total_events") > 1.5 * F.col("prev_events")) & (F.col("prev_events") > 0), no).alias("event_surge"),
        f(F.col("avg_media_tone") < -2.0, no).alias("negative_tone"),
        f(F.col("avg_trend_score") > 1.3 * F.col("prev_score"), no).alias("search_surge"),
        f(F.col("total_events") >= 50, no).alias("high_volume"),
    )
    n = sum(F.col(c).cast("int") for c in ["event_surge", "negative_tone", "search_surge", "high_volume"])
    return flags.withColumn("n_alerts", n.cast("int")).withColumn("multi_alert", F.col("n_alerts") >= 2).where(
        F.col("n_alerts") > 0
    )


def seasonal_week_index(weekly: DataFrame) -> DataFrame:
    overall = weekly.agg(F.avg("total_events").alias("_m"))
    g = weekly.groupBy("week").agg(F.count(F.lit(1)).alias("n_weeks"), F.avg("total_events").cast("double").alias("avg_events"))
    from civicpulse.operators.aggregates import attach_scalar

    out = attach_scalar(g, overall)
    return out.select(
        F.col("week").cast("int"), "n_weeks", "avg_events",
        F.when(F.col("_m") != 0, F.col("avg_events") / F.col("_m")).alias("seasonal_index"),
    )


def quarterly_events_economics(weekly: DataFrame, econ: DataFrame) -> DataFrame:
    """Weekly aggregates summed/averaged per calendar quarter, with the quarter's first-month rates."""
    d = F.col("week_start_date")
    q = weekly.groupBy(F.year(d).alias("year"), F.quarter(d).alias("quarter")).agg(
        F.count(F.lit(1)).alias("n_weeks"),
        F.sum("total_events").alias("total_events"),
        F.sum("total_fatalities").alias("total_fatalities"),
        F.sum("protests_count").alias("protests_count"),
        F.sum("total_articles").alias("total_articles"),
        F.avg("avg_media_tone").alias("avg_media_tone"),
        F.avg("avg_trend_score").alias("avg_trend_score"),
    )
    rates = econ.where(F.col("month_of_quarter") == 1).select(
        F.year("event_month").alias("year"), F.quarter("event_month").alias("quarter"),
        "gdp_growth_rate", "unemployment_rate", "youth_unemployment_rate", "inflation_rate",
    )
    out = q.join(rates, ["year", "quarter"], "left")
    return out.select(
        F.col("year").cast("int"), F.col("quarter").cast("int"),
        F.format_string("%d-Q%d", "year", "quarter").alias("quarter_label"),
        "n_weeks", "total_events", "total_fatalities", "protests_count", "total_articles",
        F.col("avg_media_tone").cast("double"), F.col("avg_trend_score").cast("double"),
        "gdp_growth_rate", "unemployment_rate", "youth_unemployment_rate", "inflation_rate",
    )


def quarter_event_extremes(q: DataFrame, n: int = 5) -> DataFrame:
    """The ``n`` quarters with the most and the fewest events, among quarters with a youth
    unemployment rate, beside that rate (ties: earlier quarter first)."""
    cols = q.where(F.col("youth_unemployment_rate").isNotNull()).select(
        "year", "quarter", "quarter_label", "total_events", "youth_unemployment_rate", "unemployment_rate")
    return top_bottom(cols, "total_events", n, ["year", "quarter"])


def quarterly_from_raw(t: Tables) -> DataFrame:
    return quarterly_events_economics(weekly_from_raw(t), econ_monthly(t.econ_quarterly))


def search_theme_weekly(trends: DataFrame) -> DataFrame:
    return national_trends(trends).groupBy(
        week_start_sunday("event_date").alias("week_start_date"), "search_theme", "search_language"
    ).agg(
        F.count_distinct("search_term").alias("n_terms"),
        F.avg("trend_score").cast("double").alias("avg_score"),
        F.max("trend_score").alias("max_score"),
    )


def search_term_profile(trends: DataFrame) -> DataFrame:
    """Per (term, year): point statistics and display mismatches ('<1' is the text of a 0 score)."""
    shown = F.when(F.col("trend_score") == 0, F.lit("<1")).otherwise(F.col("trend_score").cast("string"))
    mismatch = ~F.coalesce(F.col("trend_value_display") == shown, F.lit(False))
    return national_trends(trends).groupBy("search_term", F.year("event_date").cast("int").alias("year")).agg(
        F.count(F.lit(1)).alias("n_points"),
        F.avg("trend_score").cast("double").alias("avg_score"),
        F.min("trend_score").alias("min_score"),
        F.max("trend_score").alias("max_score"),
        F.count(F.when(mismatch, 1)).alias("mismatches"),
    )


def search_term_dimension(trends: DataFrame, payloads: DataFrame) -> DataFrame:
    """Tracked search terms by theme and language, with the data fetched for each.

    Terms are compared without surrounding blanks and in lower case.  ``trends`` are the raw points,
    ``payloads`` the raw answers; repeated rows count each time.
    """
    term = [F.col("search_theme"), lower_latin(F.trim("search_term")).alias("search_term"), F.col("search_language")]
    points = trends.select(*term, F.lit(1).alias("point"), F.lit(0).alias("payload"), F.col("event_date").cast("date").alias("week"))
    rows = points.unionByName(payloads.select(*term, F.lit(0).alias("point"), F.lit(1).alias("payload"), F.lit(None).cast("date").alias("week")))
    return rows.groupBy("search_theme", "search_term", "search_language").agg(
        F.sum("point").alias("n_points"), F.sum("payload").alias("n_payloads"), F.min("week").alias("first_week"), F.max("week").alias("last_week"))


def media_topic_monthly(media: DataFrame) -> DataFrame:
    return media.groupBy(month_start("article_date").alias("month"), "topic").agg(
        F.count_distinct("article_date").alias("n_days"),
        F.coalesce(F.sum("article_count"), F.lit(0)).cast("long").alias("total_articles"),
        F.avg("avg_tone").cast("double").alias("avg_tone"),
    )


def pre_post_intervention(events: DataFrame, media: DataFrame, trends: DataFrame, months: list[str]) -> DataFrame:
    """Monthly averages in the 3 months before and the intervention month plus 2 after, per intervention.

    Intervention months are a small parameter list (a broadcast literal table); each source is
    reduced to monthly rows before it meets them.
    """
    spark = events.sparkSession
    iv = spark.createDataFrame([(m,) for m in months], "m string").select(
        F.trunc(F.col("m").cast("date"), "month").alias("intervention_month")
    ).distinct()
    offsets = F.explode(F.array(*[F.struct(F.lit(o).alias("off"), F.lit(s).alias("side")) for o, s in
                                  [(-3, "before"), (-2, "before"), (-1, "before"), (0, "after"), (1, "after"), (2, "after")]]))
    win = iv.select("intervention_month", offsets.alias("o")).select(
        "intervention_month", F.col("o.side").alias("side"),
        F.add_months("intervention_month", F.col("o.off")).alias("month"),
    )
    ev = events.groupBy(month_start("event_date").alias("month")).agg(F.count(F.lit(1)).alias("n"))
    tr = trends.groupBy(month_start("event_date").alias("month")).agg(
        F.sum("trend_score").alias("ts_sum"), F.count("trend_score").alias("ts_n"))
    md = media.groupBy(month_start("article_date").alias("month")).agg(
        F.sum("avg_tone").alias("tone_sum"), F.count("avg_tone").alias("tone_n"))
    j = F.broadcast(win).join(ev, "month", "left").join(tr, "month", "left").join(md, "month", "left")
    return j.groupBy("intervention_month", "side").agg(
        F.avg(F.coalesce("n", F.lit(0))).cast("double").alias("avg_monthly_events"),
        (F.sum("ts_sum") / F.sum("ts_n")).cast("double").alias("avg_trend_score"),
        (F.sum("tone_sum") / F.sum("tone_n")).cast("double").alias("avg_tone"),
    )


# ---------------------------------------------------------------- jobs (spark, base_dir)

def weekly_indicators_job(spark: SparkSession, base_dir: str) -> DataFrame:
    """Build and store the weekly table; return the stored table."""
    out = weekly_from_raw(Tables(spark, base_dir))
    return store.write_and_read(out, f"{store.fresh_root(spark, 'weekly')}/weekly_indicators")


def recent_vs_prior_weeks_job(spark: SparkSession, base_dir: str, as_of: str | None = None) -> DataFrame:
    """Compare against ``as_of`` (default: the latest week that has media or search data).

    Event dates can lie in the future by error, so the default anchors on the sources whose
    dates are generated by the collection itself.
    """
    weekly = weekly_from_raw(Tables(spark, base_dir))
    if as_of is None:
        covered = (F.col("total_articles") > 0) | (F.col("search_terms_count") > 0)
        latest = weekly.where(covered).agg(F.max("week_start_date")).first()[0]
        as_of = (latest or dt.date.today()).isoformat()
    return recent_vs_prior_weeks(weekly, as_of)


def stress_vs_media_job(spark: SparkSession, base_dir: str) -> DataFrame:
    return stress_vs_media(weekly_from_raw(Tables(spark, base_dir)))


def weekly_alerts_job(spark: SparkSession, base_dir: str) -> DataFrame:
    return weekly_alerts(weekly_from_raw(Tables(spark, base_dir)))


def seasonal_week_index_job(spark: SparkSession, base_dir: str) -> DataFrame:
    return seasonal_week_index(weekly_from_raw(Tables(spark, base_dir)))


def quarterly_events_economics_job(spark: SparkSession, base_dir: str) -> DataFrame:
    return quarterly_from_raw(Tables(spark, base_dir))


def quarter_event_extremes_job(spark: SparkSession, base_dir: str) -> DataFrame:
    return quarter_event_extremes(quarterly_from_raw(Tables(spark, base_dir)))


def search_theme_weekly_job(spark: SparkSession, base_dir: str) -> DataFrame:
    return search_theme_weekly(clean_search_trends(Tables(spark, base_dir).search_trends))


def search_term_profile_job(spark: SparkSession, base_dir: str) -> DataFrame:
    return search_term_profile(clean_search_trends(Tables(spark, base_dir).search_trends))


def search_term_dimension_job(spark: SparkSession, base_dir: str) -> DataFrame:
    """Build and store the list of search terms; return the stored table."""
    t = Tables(spark, base_dir)
    return store.write_and_read(search_term_dimension(t.search_trends, t.trend_payloads), f"{store.fresh_root(spark, 'terms')}/search_terms")


def media_topic_monthly_job(spark: SparkSession, base_dir: str) -> DataFrame:
    return media_topic_monthly(clean_media_topics(Tables(spark, base_dir).media_topics))


# Intervention months used when the caller gives none.
DEFAULT_INTERVENTIONS = ["2018-06-01", "2020-03-01", "2022-11-01"]


def pre_post_intervention_job(spark: SparkSession, base_dir: str, months: list[str] | None = None) -> DataFrame:
    t = Tables(spark, base_dir)
    return pre_post_intervention(
        clean_events(t.conflict_events, columns=["event_date"]), clean_media_topics(t.media_topics),
        national_trends(clean_search_trends(t.search_trends)), months or DEFAULT_INTERVENTIONS,
    )
