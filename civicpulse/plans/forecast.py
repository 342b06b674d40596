"""Next-month inflation forecast from the monthly modelling table.

The forecast is the last known inflation rate (persistence) plus a learned correction: a
ridge regression (Spark ML) of next month's change on lagged event, search and economic
features.  Rates are published by quarter, so only the last month of a quarter is corrected, and
only these months are learned from.  How much of the correction is applied, from none to all, is
chosen on the latest training months, which the regression for this choice hasn't seen.
"""

from __future__ import annotations

from pyspark.ml.feature import VectorAssembler
from pyspark.ml.regression import LinearRegression
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from civicpulse.operators.aggregates import attach_scalar
from civicpulse.plans.themes import combined_from_raw
from civicpulse.sources import store
from civicpulse.sources.tables import Tables

FEATURES = ["total_labor_events", "total_economic_events", "total_distress_events", "violence_ratio",
            "high_alert_flag", "combined_search_intensity", "labor_events_lag1", "economic_events_lag1",
            "target_unemployment_rate", "target_gdp_growth"]


STRENGTHS = (0.0, 0.25, 0.5, 1.0)


def forecast_frame(combined: DataFrame) -> DataFrame:
    """Per month: persistence base (last known inflation), change features and next month's target."""
    w = Window.orderBy("event_month")
    wf = w.rowsBetween(Window.unboundedPreceding, 0)
    nxt = combined.select(F.add_months("event_month", -1).alias("event_month"),
                          F.col("target_inflation_rate").alias("next_inflation"))
    j = combined.join(nxt, "event_month", "left")
    j = j.withColumn("base", F.last("target_inflation_rate", ignorenulls=True).over(wf))
    j = j.withColumn("base_prev", F.lag("base", 1).over(w)).withColumn("base_prev3", F.lag("base", 3).over(w))
    j = j.withColumn("month_in_quarter", ((F.month("event_month") - 1) % 3).cast("double"))
    feats = [F.coalesce(F.col(c).cast("double"), F.lit(0.0)).alias(f"f_{c}") for c in FEATURES]
    return j.select(
        "event_month", "next_inflation", "base", *feats,
        F.coalesce(F.col("base") - F.col("base_prev"), F.lit(0.0)).alias("f_change1"),
        F.coalesce(F.col("base") - F.col("base_prev3"), F.lit(0.0)).alias("f_change3"),
        (F.col("month_in_quarter") == 2).cast("double").alias("f_quarter_end"),
    )


def forecast_inflation(combined: DataFrame, cut_month: str | None = None, reg: float = 1.0,
                       report_dir: str | None = None) -> DataFrame:
    """Fit on months before ``cut_month`` (default: the first 80% of months with a target) and
    predict every month with features; optionally store held-out MAE against persistence."""
    frame = forecast_frame(combined).where(F.col("base").isNotNull())
    labelled = frame.where(F.col("next_inflation").isNotNull())
    if cut_month is None:
        cut_month = labelled.agg(F.percentile_approx(F.unix_date("event_month"), 0.8)).first()[0]
        cut = F.date_from_unix_date(F.lit(cut_month))
    else:
        cut = F.lit(cut_month).cast("date")
    features = VectorAssembler(inputCols=[c for c in frame.columns if c.startswith("f_") and c != "f_quarter_end"], outputCol="features")
    train = labelled.where((F.col("event_month") < cut) & (F.col("f_quarter_end") == 1)).withColumn("label", F.col("next_inflation") - F.col("base"))
    regression = LinearRegression(regParam=reg, elasticNetParam=0.0, standardization=True, maxIter=50)
    fit = lambda rows: regression.fit(features.transform(rows))

    inner = F.date_from_unix_date(F.lit(train.agg(F.percentile_approx(F.unix_date("event_month"), 0.6)).first()[0]))
    latest = fit(train.where(F.col("event_month") < inner)).transform(features.transform(train.where(F.col("event_month") >= inner)))
    errors = latest.agg(*(F.avg(F.abs(F.col("label") - s * F.col("prediction"))) for s in STRENGTHS)).first()
    strength = min(zip(errors, STRENGTHS, strict=True))[1]
    correction = F.when(F.col("f_quarter_end") == 1, strength * F.col("prediction")).otherwise(0.0)
    scored = fit(train).transform(features.transform(frame)).withColumn("predicted_inflation", F.col("base") + correction)
    if report_dir is not None:
        held = scored.where((F.col("event_month") >= cut) & F.col("next_inflation").isNotNull())
        rep = held.agg(
            F.count(F.lit(1)).alias("n_test"),
            F.avg(F.abs(F.col("predicted_inflation") - F.col("next_inflation"))).alias("mae_model"),
            F.avg(F.abs(F.col("base") - F.col("next_inflation"))).alias("mae_persistence"),
        )
        store.write_version(attach_scalar(rep, held.sparkSession.range(1).select(cut.alias("cut_month"))), report_dir)
    return scored.select("event_month", F.col("predicted_inflation").cast("double"))


def forecast_inflation_job(spark: SparkSession, base_dir: str) -> DataFrame:
    root = store.fresh_root(spark, "forecast")
    combined = store.write_and_read(combined_from_raw(Tables(spark, base_dir)), f"{root}/combined")
    return forecast_inflation(combined, report_dir=f"{root}/forecast_error")
