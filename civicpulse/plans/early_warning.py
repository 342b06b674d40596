"""Early warning from weekly event counts: trend and season, forecasts by governorate, and a test of the alert rule."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from civicpulse.functions.dates import epoch_to_date, week_start_sunday
from civicpulse.plans.clean import clean_events
from civicpulse.plans.weekly import weekly_alerts, weekly_from_raw
from civicpulse.sources import store
from civicpulse.sources.tables import Tables

YEAR_WEEKS = 52
FORECAST_WINDOWS = (1, 4, 8, 13, 26, 52)


def reported_events(raw: DataFrame, columns: list[str]) -> DataFrame:
    """Cleaned events without those dated after the day their record was written, which are date errors."""
    events = clean_events(raw, columns=sorted({*columns, "event_date", "timestamp"}))
    return events.where(F.coalesce(F.col("event_date") <= epoch_to_date("timestamp"), F.lit(True)))


def weekly_counts(events: DataFrame, by: list[str] | None = None) -> DataFrame:
    """(*by, week_start_date, total_events) for every week from the first to the last of ``events``.

    Each group has all the weeks, those without events with 0.
    """
    by = by or []
    counts = events.groupBy(*by, week_start_sunday("event_date").alias("week_start_date")).agg(F.count(F.lit(1)).alias("total_events"))
    every = Window.partitionBy()  # one row per group
    span = counts.groupBy(*by).agg(F.min("week_start_date").alias("first"), F.max("week_start_date").alias("last")).where("first is not null")
    span = span.select(*by, F.min("first").over(every).alias("first"), F.max("last").over(every).alias("last"))
    weeks = span.select(*by, F.explode(F.sequence("first", "last", F.expr("interval 7 days"))).alias("week_start_date"))
    return weeks.join(counts, [*by, "week_start_date"], "left").withColumn("total_events", F.coalesce("total_events", F.lit(0)))


def decompose_weeks(weeks: DataFrame, period: int = YEAR_WEEKS) -> DataFrame:
    """Split ``total_events`` of consecutive weeks into trend, seasonal and remainder.

    The trend is a centred mean over one period, whose two ends count half; it is null near both ends of
    the series.  The seasonal value of a place in the period is its mean distance from the trend, moved
    so that the values of a period add up to 0.  Under two periods of weeks all three are null.
    """
    half, order = period // 2, Window.orderBy("week_start_date")  # one row per week
    around = lambda n: F.sum("total_events").over(order.rowsBetween(-n, n))
    every = Window.partitionBy()
    rows = weeks.withColumn("place", F.row_number().over(order) - 1).withColumn("n", F.count(F.lit(1)).over(every))
    whole = (F.col("place") >= half) & (F.col("place") < F.col("n") - half) & (F.col("n") >= 2 * period)
    rows = rows.withColumn("trend", F.when(whole, (around(half) + around(half - 1)) / (2 * period)))
    own = F.avg(F.col("total_events") - F.col("trend")).over(Window.partitionBy(F.col("place") % period))
    # the mean over one full period gives each place the same weight
    rows = rows.withColumn("own", own).withColumn("seasonal", F.col("own") - F.avg(F.when(F.col("place") < period, F.col("own"))).over(every))
    return rows.select("week_start_date", "total_events", "trend", "seasonal", (F.col("total_events") - F.col("trend") - F.col("seasonal")).alias("remainder"))


def _median_of_last(past: str, n: int) -> Column:
    """Median of the last ``n`` elements of an array, of all if there are fewer, null if there are none."""
    last = F.array_sort(F.slice(past, F.greatest(F.size(past) - n + 1, F.lit(1)), F.lit(n)))
    middle = lambda shift: F.get(last, F.floor((F.size(last) + shift) / 2).cast("int"))
    return (middle(-1) + middle(0)) / 2


def forecast_weeks(weeks: DataFrame, by: str, windows: tuple[int, ...] = FORECAST_WINDOWS) -> tuple[DataFrame, DataFrame]:
    """Forecast ``total_events`` of each group one week ahead; returns (forecasts, error report).

    A forecast is the median of the group's last weeks.  How many weeks is learned over all groups
    together: the number with the least absolute error before the last fifth of the weeks.  That fifth is
    held out and forecast, as is the week after the last, whose count is null.  The report compares the
    mean absolute error over the held-out weeks with that of repeating the week before.
    """
    order = Window.partitionBy(by).orderBy("week_start_date")
    after = weeks.groupBy(by).agg(F.date_add(F.max("week_start_date"), 7).alias("week_start_date"), F.lit(None).cast("long").alias("total_events"))
    rows = weeks.select(by, "week_start_date", "total_events").unionByName(after)
    rows = rows.select("*", F.row_number().over(order).alias("place"), (F.count(F.lit(1)).over(Window.partitionBy(by)) - 1).alias("n"), F.collect_list("total_events").over(order.rowsBetween(-max(windows), -1)).alias("past"))
    rows = rows.select("*", *[_median_of_last("past", n).alias(f"last_{n}") for n in windows])
    held_out = F.col("place") > F.col("n") - F.floor(F.col("n") / 5)
    error = lambda n: F.avg(F.when(F.col("total_events").isNotNull(), F.abs(F.col("total_events") - F.col(f"last_{n}"))))
    learned = rows.where(~held_out).agg(F.array_min(F.array(*[F.struct(F.coalesce(error(n), F.lit(0.0)).alias("error"), F.lit(n).alias("weeks")) for n in windows])).alias("best"))
    weeks_used = learned.first().best.weeks
    forecasts = rows.where(held_out | F.col("total_events").isNull()).select(by, "week_start_date", F.col("total_events").alias("actual_events"), F.coalesce(f"last_{weeks_used}", F.lit(0.0)).alias("predicted_events"))
    report = rows.where(held_out).agg(F.lit(weeks_used).alias("weeks_used"), error(weeks_used).alias("error"), error(1).alias("error_of_week_before"), F.count("total_events").alias("n_forecasts"))
    return forecasts, report


def alert_backtest(weekly: DataFrame, rise: float = 1.5) -> DataFrame:
    """How often weeks with 0, 1, 2 ... alerts are followed by an escalation within two weeks.

    A week escalates if one of the next two has over ``rise`` times its events; weeks without both of
    these don't count.  ``lift`` is the rate of escalation over that of all counted weeks.
    """
    weeks = weekly.where("avg_trend_score is not null and avg_media_tone is not null").select("week_start_date", "total_events")
    for k in (1, 2):
        weeks = weeks.join(weeks.select(F.date_sub("week_start_date", 7 * k).alias("week_start_date"), F.col("total_events").alias(f"after_{k}")), "week_start_date", "left")
    weeks = weeks.where("after_1 is not null and after_2 is not null")
    alerts = weekly_alerts(weekly).select("week_start_date", "n_alerts")
    found = weeks.join(alerts, "week_start_date", "left").select(F.coalesce("n_alerts", F.lit(0)).alias("n_alerts"), (F.greatest("after_1", "after_2") > rise * F.col("total_events")).cast("long").alias("escalated"))
    counts = found.groupBy("n_alerts").agg(F.count(F.lit(1)).alias("n_weeks"), F.sum("escalated").alias("escalated_weeks")).withColumn("escalation_rate", F.col("escalated_weeks") / F.col("n_weeks"))
    every = Window.partitionBy()
    return counts.withColumn("lift", F.try_divide(F.col("escalation_rate"), F.sum("escalated_weeks").over(every) / F.sum("n_weeks").over(every)))


# ---------------------------------------------------------------- jobs (spark, base_dir)

def weekly_event_decomposition_job(spark: SparkSession, base_dir: str) -> DataFrame:
    return decompose_weeks(weekly_counts(reported_events(Tables(spark, base_dir).conflict_events, [])))


def forecast_governorate_events_job(spark: SparkSession, base_dir: str) -> DataFrame:
    """Forecast each governorate's events; the report of held-out errors is stored."""
    events = reported_events(Tables(spark, base_dir).conflict_events, ["governorate_name"]).where("governorate_name is not null")
    root = store.fresh_root(spark, "forecast")
    weeks = store.write_and_read(weekly_counts(events, ["governorate_name"]), f"{root}/governorate_weeks")
    forecasts, report = forecast_weeks(weeks, "governorate_name")
    store.write_version(report, f"{root}/forecast_errors")
    return forecasts


def alert_backtest_job(spark: SparkSession, base_dir: str) -> DataFrame:
    return alert_backtest(weekly_from_raw(Tables(spark, base_dir)))
