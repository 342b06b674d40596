"""Annual indicator store and its reports (focal country series, period comparisons, reconciliation)."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from civicpulse.sources import store
from civicpulse.sources.tables import Tables

FOCAL_COUNTRY = "VLD"

# Indicator codes and the wide-table column each becomes.
INDICATOR_COLUMNS = {
    "ECO.GDP.GRW": "gdp_growth",
    "PRC.CPI.INF": "inflation_cpi",
    "LAB.UNE.TOT": "unemployment_total",
    "LAB.UNE.YTH": "unemployment_youth",
    "AGR.FOOD.IDX": "food_production_index",
    "DEM.POP.TOT": "population",
    "ECO.GDP.PCP": "gdp_per_capita",
}

# Direction in which each indicator improves: +1 higher is better, -1 lower is better.
INDICATOR_POLARITY = {
    "ECO.GDP.GRW": 1, "AGR.FOOD.IDX": 1, "ECO.GDP.PCP": 1, "DEM.POP.TOT": 1,
    "PRC.CPI.INF": -1, "LAB.UNE.TOT": -1, "LAB.UNE.YTH": -1,
}

PERIOD_A = (2015, 2019)
PERIOD_B = (2020, 2024)


def indicator_long(raw: DataFrame) -> DataFrame:
    """Long indicator table: exact copies once, integer year (rows with a non-integer year dropped)."""
    return raw.distinct().select(
        "indicator_code", F.trim("year").try_cast("int").alias("year"), "country_code", "country_name",
        "indicator_name", "value",
    ).where(F.col("year").isNotNull())


def focal_values(raw: DataFrame, country: str = FOCAL_COUNTRY) -> DataFrame:
    """(indicator_code, year, value) for the focal country: max non-null value per code and year."""
    return indicator_long(raw.where(F.col("country_code") == country)).where(F.col("value").isNotNull()).groupBy(
        "indicator_code", "year").agg(F.max("value").alias("value"))


def indicator_wide(raw: DataFrame) -> DataFrame:
    """One row per (year, country): one column per indicator code (max non-null value)."""
    long = indicator_long(raw)
    codes = list(INDICATOR_COLUMNS)
    wide = long.groupBy("year", "country_code", "country_name").pivot("indicator_code", codes).agg(F.max("value"))
    return wide.select("year", "country_code", "country_name",
                       *[F.col(f"`{c}`").cast("double").alias(n) for c, n in INDICATOR_COLUMNS.items()])


def indicator_yoy(raw: DataFrame) -> DataFrame:
    v = focal_values(raw)
    w = Window.partitionBy("indicator_code").orderBy("year")
    out = v.withColumn("prev_value", F.lag("value").over(w))
    return out.select(
        "indicator_code", "year", "value", "prev_value",
        (F.col("value") - F.col("prev_value")).alias("yoy_change"),
        F.when(F.col("prev_value") != 0, 100.0 * (F.col("value") - F.col("prev_value")) / F.col("prev_value")).alias("yoy_pct"),
    )


def indicator_period_compare(raw: DataFrame, a=PERIOD_A, b=PERIOD_B) -> DataFrame:
    v = indicator_long(raw.where(F.col("country_code") == FOCAL_COUNTRY)).where(F.col("value").isNotNull())
    g = v.groupBy("indicator_code").agg(
        F.avg(F.when(F.col("year").between(*a), F.col("value"))).alias("avg_a"),
        F.avg(F.when(F.col("year").between(*b), F.col("value"))).alias("avg_b"),
    ).where(F.col("avg_a").isNotNull() & F.col("avg_b").isNotNull())
    pol = F.create_map(*[x for k, s in INDICATOR_POLARITY.items() for x in (F.lit(k), F.lit(s))])[F.col("indicator_code")]
    change = F.col("avg_b") - F.col("avg_a")
    better = change * pol
    assessment = F.when(change == 0, "stable").when(better > 0, "improved").when(better < 0, "worsened")
    return g.select(
        "indicator_code", "avg_a", "avg_b", change.alias("change"),
        F.when(F.col("avg_a") != 0, 100.0 * change / F.col("avg_a")).alias("change_pct"),
        assessment.alias("assessment"),
    )


def indicator_endpoints(raw: DataFrame) -> DataFrame:
    v = focal_values(raw)
    g = v.groupBy("indicator_code").agg(
        F.min(F.struct("year", "value")).alias("first"), F.max(F.struct("year", "value")).alias("last"),
        F.count_distinct("year").alias("n_years"),
    )
    return g.select(
        "indicator_code", F.col("first.year").alias("first_year"), F.col("first.value").alias("first_value"),
        F.col("last.year").alias("last_year"), F.col("last.value").alias("last_value"),
        (F.col("last.value") - F.col("first.value")).alias("total_change"), "n_years",
    )


def indicator_describe(raw: DataFrame) -> DataFrame:
    v = raw.distinct().where(F.col("value").isNotNull())
    return v.groupBy("indicator_code").agg(
        F.count("value").alias("n_values"),
        F.count_distinct("country_code").alias("n_countries"),
        F.count_distinct("year").alias("n_years"),
        F.min("value").alias("min_value"), F.max("value").alias("max_value"),
        F.avg("value").alias("avg_value"), F.stddev_samp("value").alias("stddev_value"),
    )


def unemployment_reconciliation(econ_raw: DataFrame, indicators_raw: DataFrame) -> DataFrame:
    """Annualised quarterly unemployment (each metric averaged separately) against the annual series."""
    q = econ_raw.select(
        F.trim("year").try_cast("int").alias("year"), F.trim("metric").alias("metric"),
        F.trim("value").try_cast("double").alias("v"),
    ).where(F.col("v").isNotNull() & F.col("year").isNotNull()).groupBy("year").agg(
        F.avg(F.when(F.col("metric") == "unemployment", F.col("v"))).alias("qtr_unemployment"),
        F.avg(F.when(F.col("metric") == "youth_unemployment", F.col("v"))).alias("qtr_youth_unemployment"),
    )
    a = focal_values(indicators_raw).groupBy("year").agg(
        F.max(F.when(F.col("indicator_code") == "LAB.UNE.TOT", F.col("value"))).alias("annual_unemployment"),
        F.max(F.when(F.col("indicator_code") == "LAB.UNE.YTH", F.col("value"))).alias("annual_youth_unemployment"),
    )
    j = q.join(a, "year", "full")
    y = F.col("year")
    period = F.when(y < 2016, "Pre-2016 (Aligned)").when(y == 2016, "2016 (Divergence Starts)").otherwise("Post-2016 (Diverged)")
    return j.select(
        y.cast("int"), "qtr_unemployment", "annual_unemployment", "qtr_youth_unemployment", "annual_youth_unemployment",
        (F.col("qtr_unemployment") - F.col("annual_unemployment")).alias("gap"), period.alias("period"),
    )


def load_world_indicators(raw: DataFrame, root: str) -> DataFrame:
    """Store the long table (split by code), and the wide table; return the stored wide table."""
    long = indicator_long(raw)
    store.write_version(long, f"{root}/worldbank_long", partition_by=["indicator_code"])
    return store.write_and_read(indicator_wide(raw), f"{root}/worldbank_wide")


def split_indicators_by_code(raw: DataFrame, root: str) -> DataFrame:
    """Write one folder per indicator code (a partitioned write: one scan, no per-code jobs)."""
    return store.write_and_read(indicator_long(raw), f"{root}/indicators_by_code", partition_by=["indicator_code"]).select(
        "indicator_code", "year", "country_code", "country_name", "indicator_name", "value"
    )


def duplicate_keys_report(boundaries: DataFrame, indicators: DataFrame) -> DataFrame:
    """Keys occurring more than once: boundaries by shape_id and shape_name, indicators by (year, country, code)."""
    def dup(df, table, kind, key):
        return df.groupBy(key.alias("key_value")).agg(F.count(F.lit(1)).alias("n_rows")).where(
            (F.col("n_rows") > 1) & F.col("key_value").isNotNull()
        ).select(F.lit(table).alias("table_name"), F.lit(kind).alias("key_kind"), "key_value", "n_rows")

    return (
        dup(boundaries, "boundaries", "shape_id", F.col("shape_id"))
        .unionByName(dup(boundaries, "boundaries", "shape_name", F.col("shape_name")))
        .unionByName(dup(indicators, "world_indicators", "year|country_code|indicator_code",
                         F.concat_ws("|", "year", "country_code", "indicator_code")))
    )


# ---------------------------------------------------------------- jobs (spark, base_dir)

def indicator_yoy_job(spark: SparkSession, base_dir: str) -> DataFrame:
    return indicator_yoy(Tables(spark, base_dir).world_indicators)


def indicator_period_compare_job(spark: SparkSession, base_dir: str) -> DataFrame:
    return indicator_period_compare(Tables(spark, base_dir).world_indicators)


def indicator_endpoints_job(spark: SparkSession, base_dir: str) -> DataFrame:
    return indicator_endpoints(Tables(spark, base_dir).world_indicators)


def indicator_describe_job(spark: SparkSession, base_dir: str) -> DataFrame:
    return indicator_describe(Tables(spark, base_dir).world_indicators)


def unemployment_reconciliation_job(spark: SparkSession, base_dir: str) -> DataFrame:
    t = Tables(spark, base_dir)
    return unemployment_reconciliation(t.econ_quarterly, t.world_indicators)


def load_world_indicators_job(spark: SparkSession, base_dir: str) -> DataFrame:
    return load_world_indicators(Tables(spark, base_dir).world_indicators, store.fresh_root(spark, "indicators"))


def split_indicators_by_code_job(spark: SparkSession, base_dir: str) -> DataFrame:
    return split_indicators_by_code(Tables(spark, base_dir).world_indicators, store.fresh_root(spark, "indicators"))


def duplicate_keys_report_job(spark: SparkSession, base_dir: str) -> DataFrame:
    t = Tables(spark, base_dir)
    return duplicate_keys_report(t.boundaries, t.world_indicators)
