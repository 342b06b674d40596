"""How the series move together: correlation matrix, lead/lag, lagged regression, test batteries.

All statistics run as Spark aggregates (population covariance and standard deviations) over the
weekly, monthly or quarterly tables; many pairs share one pass and are unpivoted to rows.  Only
the p-value of each result row uses a small vectorised Python helper.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from civicpulse.functions.stats import p_value, significance, strength
from civicpulse.operators.correlation import pair_stats, regression_stats
from civicpulse.plans.themes import combined_from_raw
from civicpulse.plans.weekly import quarterly_from_raw, weekly_from_raw
from civicpulse.sources import store
from civicpulse.sources.tables import Tables

QUARTERLY_VARIABLES = ["total_events", "total_fatalities", "protests_count", "avg_media_tone", "avg_trend_score",
                       "unemployment_rate", "inflation_rate", "gdp_growth_rate"]

WEEKLY_LAG_PAIRS = [("total_events", "avg_trend_score"), ("total_events", "avg_media_tone"),
                    ("avg_trend_score", "avg_media_tone")]

REGRESSION_PAIRS = [
    ("total_labor_events", "target_unemployment_rate"),
    ("total_economic_events", "target_inflation_rate"),
    ("avg_unemployment_search", "target_unemployment_rate"),
    ("avg_inflation_search", "target_inflation_rate"),
    ("total_distress_events", "target_gdp_growth"),
]

DIRECTION_PAIRS = [("total_events", "unemployment_rate"), ("total_events", "inflation_rate"),
                   ("avg_trend_score", "unemployment_rate"), ("protests_count", "gdp_growth_rate")]

# Weekly series compared pairwise: events, searches, media volume and tone.
WEEKLY_VARIABLES = ["total_events", "total_fatalities", "avg_trend_score", "economic_search_intensity",
                    "total_articles", "avg_media_tone"]

WEEKLY_DRIVERS = ["avg_trend_score", "economic_search_intensity", "avg_media_tone", "total_articles"]
WEEKLY_LAGS = [1, 2, 4, 8, 12]

MONTHLY_BATTERY = [
    ("total_labor_events", "avg_unemployment_search", 0),
    ("total_economic_events", "avg_inflation_search", 0),
    ("total_distress_events", "target_unemployment_rate", 0),
    ("total_distress_events", "target_inflation_rate", 1),
    ("combined_search_intensity", "target_inflation_rate", 1),
    ("violence_ratio", "target_gdp_growth", 1),
]

# Relationships the correlation summary is expected to support, by default.
REQUIRED_FINDINGS = ["total_economic_events_to_target_inflation_rate", "avg_inflation_search_to_target_inflation_rate"]


def correlation_matrix(q: DataFrame, variables: list[str] = QUARTERLY_VARIABLES, min_n: int = 5) -> DataFrame:
    pairs = [(x, y, F.col(x), F.col(y)) for i, x in enumerate(variables) for y in variables[i + 1:]]
    out = pair_stats(q, pairs, min_n).withColumn("p_value", p_value("r", "n"))
    return out.orderBy("_i").select(
        "x", "y", "n", "r", "p_value", strength(F.col("r")).alias("strength"),
        significance(F.col("p_value")).alias("significance"),
    )


def lag_cross_correlation(weekly: DataFrame, pairs=WEEKLY_LAG_PAIRS, max_lag: int = 4, min_n: int = 10) -> DataFrame:
    """Row-indexed lead/lag correlation: L < 0 pairs x(i) with y(i+|L|); L > 0 pairs x(i+L) with y(i)."""
    w = Window.orderBy("week_start_date")
    cols = sorted({c for p in pairs for c in p})
    led = weekly.select(
        *[F.col(c) for c in cols],
        *[F.lead(c, k).over(w).alias(f"{c}__lead{k}") for c in cols for k in range(1, max_lag + 1)],
    )
    spec = []
    for x, y in pairs:
        for lag in range(-max_lag, max_lag + 1):
            if lag < 0:
                xc, yc = F.col(x), F.col(f"{y}__lead{-lag}")
            elif lag > 0:
                xc, yc = F.col(f"{x}__lead{lag}"), F.col(y)
            else:
                xc, yc = F.col(x), F.col(y)
            spec.append((f"{x}|{lag}", y, xc, yc))
    out = pair_stats(led, spec, min_n)
    parts = F.split("x", r"\|")
    return out.orderBy("_i").select(
        parts[0].alias("x"), "y", parts[1].cast("int").alias("lag"), "n", "r"
    )


def best_lag(lags: DataFrame) -> DataFrame:
    """Strongest lag per pair: greatest |r|, ties to the smaller |lag|, then the negative lag."""
    best = lags.where(F.col("r").isNotNull()).groupBy("x", "y").agg(
        F.max(F.struct(F.abs("r").alias("a"), (-F.abs("lag")).alias("b"), (-F.col("lag")).alias("c"),
                       "lag", "r", "n")).alias("v")
    )
    lag = F.col("v.lag")
    return best.select(
        "x", "y", lag.alias("best_lag"), F.col("v.r").alias("best_r"), F.col("v.n").alias("n"),
        F.when(lag < 0, "x").when(lag > 0, "y").otherwise("same_week").alias("leader"),
    )


def _with_previous_month(df: DataFrame, cols: list[str], months: int = 1) -> DataFrame:
    """Join each month with the values of ``cols`` from ``months`` calendar months earlier (``<col>__prev``)."""
    prev = df.select(F.add_months("event_month", months).alias("event_month"),
                     *[F.col(c).alias(f"{c}__prev") for c in cols])
    return df.join(prev, "event_month", "left")


def lagged_regression(combined: DataFrame, pairs=REGRESSION_PAIRS, min_n: int = 10) -> DataFrame:
    preds = sorted({p for p, _ in pairs})
    j = _with_previous_month(combined, preds)
    spec = [(p, t, F.col(f"{p}__prev"), F.col(t)) for p, t in pairs]
    out = regression_stats(j, spec, min_n)
    nulls = F.col("r").isNull()
    return out.orderBy("_i").select(
        F.col("x").alias("predictor"), F.col("y").alias("target"), F.lit(1).alias("lag_months"), "n",
        F.when(~nulls, F.col("slope")).alias("slope"), F.when(~nulls, F.col("intercept")).alias("intercept"),
        "r", F.when(~nulls, F.col("r2")).alias("r2"), "p_value",
    )


def directional_relationship(q: DataFrame, pairs=DIRECTION_PAIRS, min_sig_n: int = 5, alpha: float = 0.05) -> DataFrame:
    """A(t-1) -> B(t) against B(t-1) -> A(t) on the quarter-ordered table."""
    w = Window.orderBy("year", "quarter")
    cols = sorted({c for p in pairs for c in p})
    lagged = q.select(*cols, *[F.lag(c, 1).over(w).alias(f"{c}__prev") for c in cols])
    spec = []
    for a, b in pairs:
        spec.append((a, b, F.col(f"{a}__prev"), F.col(b)))
        spec.append((b, a, F.col(f"{b}__prev"), F.col(a)))
    st = pair_stats(lagged, spec, 3).withColumn("p", p_value("r", "n"))
    ab = st.where(F.col("_i") % 2 == 0).select(F.col("x").alias("a"), F.col("y").alias("b"), F.col("n").alias("n_ab"),
                                               F.col("r").alias("r_ab"), F.col("p").alias("p_ab"), "_i")
    ba = st.where(F.col("_i") % 2 == 1).select(F.col("y").alias("a"), F.col("x").alias("b"), F.col("n").alias("n_ba"),
                                               F.col("r").alias("r_ba"), F.col("p").alias("p_ba"))
    j = ab.join(ba, ["a", "b"])
    sig_ab = F.coalesce((F.col("n_ab") >= min_sig_n) & (F.col("p_ab") < alpha), F.lit(False))
    sig_ba = F.coalesce((F.col("n_ba") >= min_sig_n) & (F.col("p_ba") < alpha), F.lit(False))
    direction = F.when(sig_ab & sig_ba, "bidirectional").when(sig_ab, "a_to_b").when(sig_ba, "b_to_a").otherwise("none")
    stronger = (
        F.when(F.col("r_ab").isNull() | F.col("r_ba").isNull(), None)
        .when(F.abs("r_ab") > F.abs("r_ba"), "a_to_b")
        .when(F.abs("r_ab") < F.abs("r_ba"), "b_to_a")
        .otherwise("equal")
    )
    return j.orderBy("_i").select("a", "b", "n_ab", "r_ab", "p_ab", "n_ba", "r_ba", "p_ba",
                                  direction.alias("direction"), stronger.alias("stronger"))


def correlation_summary(reg: DataFrame) -> DataFrame:
    r = F.col("r")
    a = F.abs(r)
    level = F.when(a > 0.5, "strong").when(a > 0.3, "moderate").otherwise("weak")
    sign = F.when(r < 0, "negative").otherwise("positive")
    base = F.concat_ws(" ", level, sign)
    interp = F.when(r.isNull(), None).when(F.col("p_value") < 0.05, F.concat(F.lit("significant "), base)).otherwise(base)
    return reg.select(
        F.concat_ws("_to_", "predictor", "target").alias("relationship"),
        r.alias("correlation"), "p_value", F.col("lag_months").cast("int"), "n",
        interp.alias("interpretation"),
        F.coalesce((a >= 0.25) & (F.col("p_value") < 0.05), F.lit(False)).alias("is_valid"),
    )


def check_required_findings(summary: DataFrame, required: list[str]) -> DataFrame:
    """One row per required relationship that is missing or not valid (an empty result passes)."""
    spark = summary.sparkSession
    req = spark.createDataFrame([(n,) for n in dict.fromkeys(required)], "relationship string")
    found = summary.groupBy("relationship").agg(F.count(F.lit(1)).alias("found"), F.bool_or("is_valid").alias("any_valid"))
    j = F.broadcast(req).join(found, "relationship", "left").select(
        "relationship", F.coalesce("found", F.lit(0)).cast("long").alias("found"),
        F.coalesce("any_valid", F.lit(False)).alias("any_valid"),
    )
    reason = F.when(F.col("found") == 0, "missing").when(~F.col("any_valid"), "not_valid")
    return j.withColumn("reason", reason).where(F.col("reason").isNotNull())


def weekly_lag_correlations(weekly: DataFrame, drivers=WEEKLY_DRIVERS, lags=WEEKLY_LAGS, min_n: int = 10) -> DataFrame:
    """Driver of week w - 7L days against total_events of week w, by calendar week (absent weeks give no pair)."""
    shifted = weekly.select(F.explode(F.array(*[F.lit(l) for l in lags])).alias("lag_weeks"), "week_start_date", *drivers)
    shifted = shifted.select("lag_weeks", F.date_add("week_start_date", F.col("lag_weeks") * 7).alias("week_start_date"),
                             *drivers)
    j = shifted.join(weekly.select("week_start_date", F.col("total_events").alias("_y")), "week_start_date")
    from civicpulse.operators.correlation import gated_corr

    aggs = []
    for i, d in enumerate(drivers):
        n, r = gated_corr(F.col(d), F.col("_y"), min_n)
        aggs += [n.alias(f"n{i}"), r.alias(f"r{i}")]
    g = j.groupBy("lag_weeks").agg(*aggs)
    spine = weekly.sparkSession.createDataFrame([(l,) for l in lags], "lag_weeks int")
    g = F.broadcast(spine).join(g, "lag_weeks", "left")
    rows = F.array(*[F.struct(F.lit(d).alias("driver"), F.coalesce(F.col(f"n{i}"), F.lit(0)).cast("long").alias("n"),
                              F.col(f"r{i}").cast("double").alias("r")) for i, d in enumerate(drivers)])
    out = g.select(F.col("lag_weeks").cast("int"), F.inline(rows))
    return out.select("driver", "lag_weeks", "n", "r")


def monthly_test_battery(combined: DataFrame, tests=MONTHLY_BATTERY, min_n: int = 10) -> DataFrame:
    lag1 = sorted({x for x, _, lag in tests if lag == 1})
    j = _with_previous_month(combined, lag1)
    spec = [(f"{x}|{lag}", y, F.col(f"{x}__prev") if lag == 1 else F.col(x), F.col(y)) for x, y, lag in tests]
    out = pair_stats(j, spec, min_n).withColumn("p_value", p_value("r", "n"))
    parts = F.split("x", r"\|")
    return out.orderBy("_i").select(
        parts[0].alias("x"), "y", parts[1].cast("int").alias("lag_months"), "n", "r", "p_value",
        F.coalesce(F.col("p_value") < 0.05, F.lit(False)).alias("significant"),
    )


# ---------------------------------------------------------------- jobs (spark, base_dir)

def correlation_matrix_job(spark: SparkSession, base_dir: str) -> DataFrame:
    return correlation_matrix(quarterly_from_raw(Tables(spark, base_dir)))


def weekly_correlation_matrix_job(spark: SparkSession, base_dir: str) -> DataFrame:
    return correlation_matrix(weekly_from_raw(Tables(spark, base_dir)), WEEKLY_VARIABLES, min_n=10)


def lag_cross_correlation_job(spark: SparkSession, base_dir: str) -> DataFrame:
    return lag_cross_correlation(weekly_from_raw(Tables(spark, base_dir)))


def best_lag_job(spark: SparkSession, base_dir: str) -> DataFrame:
    return best_lag(lag_cross_correlation(weekly_from_raw(Tables(spark, base_dir))))


def lagged_regression_job(spark: SparkSession, base_dir: str) -> DataFrame:
    return lagged_regression(combined_from_raw(Tables(spark, base_dir)))


def directional_relationship_job(spark: SparkSession, base_dir: str) -> DataFrame:
    return directional_relationship(quarterly_from_raw(Tables(spark, base_dir)))


def correlation_summary_job(spark: SparkSession, base_dir: str) -> DataFrame:
    """Build and store the correlation summary; return the stored table."""
    out = correlation_summary(lagged_regression(combined_from_raw(Tables(spark, base_dir))))
    return store.write_and_read(out, f"{store.fresh_root(spark, 'stats')}/correlation_summary")


def check_required_findings_job(spark: SparkSession, base_dir: str, required: list[str] | None = None) -> DataFrame:
    summary = correlation_summary(lagged_regression(combined_from_raw(Tables(spark, base_dir))))
    return check_required_findings(summary, required or REQUIRED_FINDINGS)


def weekly_lag_correlations_job(spark: SparkSession, base_dir: str) -> DataFrame:
    return weekly_lag_correlations(weekly_from_raw(Tables(spark, base_dir)))


def monthly_test_battery_job(spark: SparkSession, base_dir: str) -> DataFrame:
    return monthly_test_battery(combined_from_raw(Tables(spark, base_dir)))
