"""Whether one series helps to predict another: Granger tests by week, changes from quarter to quarter."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from civicpulse.functions.stats import p_value
from civicpulse.operators.correlation import pair_stats
from civicpulse.operators.regression import nested_f_tests
from civicpulse.plans.weekly import quarterly_from_raw, weekly_from_raw
from civicpulse.sources import store
from civicpulse.sources.tables import Tables

CAUSALITY_PAIRS = [("total_events", "avg_trend_score"), ("avg_trend_score", "total_events"), ("total_events", "total_articles"), ("total_articles", "total_events")]
MAX_LAGS = 4

QUARTERLY_MEASURES = ["total_events", "avg_trend_score", "unemployment_rate", "youth_unemployment_rate", "gdp_growth_rate"]
# a predictor of the quarter before and the outcome of the quarter; "_change" is the change since then
CHANGE_TESTS = [
    ("total_events", "unemployment_rate_change"), ("total_events", "youth_unemployment_rate_change"), ("total_events", "gdp_growth_rate_change"),
    ("avg_trend_score", "youth_unemployment_rate"), ("youth_unemployment_rate", "total_events"),
]


def granger_causality(weekly: DataFrame, pairs: list[tuple[str, str]] = CAUSALITY_PAIRS, max_lags: int = MAX_LAGS, alpha: float = 0.05) -> DataFrame:
    """For each (cause, effect) and 1 to ``max_lags`` lags, an F test of the cause's past values.

    The effect is fitted on its own last values and then also on those of the cause.  ``weekly`` has one
    row per week; weeks without media tone or search interest are left out, and a week counts only if
    all the weeks that it looks back to are there.
    """
    weeks = weekly.where("avg_trend_score is not null and avg_media_tone is not null")
    names = sorted({c for pair in pairs for c in pair})
    order = Window.orderBy("week_start_date")  # one row per week
    steps = range(1, max_lags + 1)
    past = weeks.select("week_start_date", *names, *[F.lag(c, k).over(order).alias(f"{c}_{k}") for c in [*names, "week_start_date"] for k in steps])

    def case(cause: str, effect: str, lags: int) -> F.Column:
        complete = F.datediff("week_start_date", f"week_start_date_{lags}") == 7 * lags
        values = {"y": effect} | {f"y{k}": f"{effect}_{k}" for k in steps} | {f"x{k}": f"{cause}_{k}" for k in steps}
        return F.struct(F.lit(cause).alias("cause"), F.lit(effect).alias("effect"), F.lit(lags).alias("lags"), complete.alias("complete"), *[F.col(c).cast("double").alias(n) for n, c in values.items()])

    cases = [(c, e, p) for c, e in pairs for p in steps]
    rows = past.select(F.inline(F.array(*[case(*c) for c in cases]))).where("complete")
    tests = nested_f_tests(rows, ["cause", "effect", "lags"], "y", [f"y{k}" for k in steps], [f"x{k}" for k in steps], "lags")
    every = weekly.sparkSession.createDataFrame(cases, "cause string, effect string, lags int")
    found = every.join(tests, ["cause", "effect", "lags"], "left")
    return found.select("cause", "effect", "lags", F.coalesce("n", F.lit(0)).cast("long").alias("n"), "f_stat", "p_value", F.coalesce(F.col("p_value") < alpha, F.lit(False)).alias("significant"))


def with_quarter_before(quarterly: DataFrame, measures: list[str] = QUARTERLY_MEASURES) -> DataFrame:
    """Add ``<measure>_before``, the value of the previous calendar quarter, and ``<measure>_change``."""
    number = F.col("year") * 4 + F.col("quarter")
    before = quarterly.select((number + 1).alias("_number"), *[F.col(m).alias(f"{m}_before") for m in measures])
    joined = quarterly.withColumn("_number", number).join(before, "_number", "left").drop("_number")
    return joined.select("*", *[(F.col(m) - F.col(f"{m}_before")).alias(f"{m}_change") for m in measures])


def quarterly_change_tests(quarters: DataFrame, tests: list[tuple[str, str]] = CHANGE_TESTS, min_n: int = 5, alpha: float = 0.05) -> DataFrame:
    """Correlation of each predictor's value of the quarter before with the outcome of the quarter.

    ``quarters`` comes from ``with_quarter_before``.
    """
    found = pair_stats(quarters, [(x, y, F.col(f"{x}_before"), F.col(y)) for x, y in tests], min_n).withColumn("p_value", p_value("r", "n"))
    return found.select(F.col("x").alias("predictor"), F.col("y").alias("outcome"), "n", "r", "p_value", F.coalesce(F.col("p_value") < alpha, F.lit(False)).alias("significant"))


# ---------------------------------------------------------------- jobs (spark, base_dir)

def granger_causality_job(spark: SparkSession, base_dir: str) -> DataFrame:
    return granger_causality(weekly_from_raw(Tables(spark, base_dir)))


def quarterly_change_tests_job(spark: SparkSession, base_dir: str) -> DataFrame:
    """Store the quarterly table with its changes and run the tests on it."""
    quarters = with_quarter_before(quarterly_from_raw(Tables(spark, base_dir)))
    return quarterly_change_tests(store.write_and_read(quarters, f"{store.fresh_root(spark, 'quarters')}/quarterly_changes"))
