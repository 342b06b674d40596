"""Monthly theme feature tables (labor, economic conditions, political stability, regional identity)
and their combination.

A theme is configuration: which broad causes select its events, which fine causes it counts,
which search terms it averages and which economic targets it carries.  One function builds
every theme table from its configuration on a dense calendar-month spine.
"""

from __future__ import annotations

from dataclasses import dataclass, field

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from civicpulse.functions.dates import month_start
from civicpulse.operators.spine import month_spine
from civicpulse.operators.windows import add_lags, add_rolling_avg
from civicpulse.plans.clean import clean_events, clean_search_trends, econ_monthly, event_cause_labels, national_trends
from civicpulse.sources import store
from civicpulse.sources.tables import Tables


@dataclass
class Theme:
    name: str
    prefix: str                       # column stem: total_<prefix>_events, violent_<prefix>_events ...
    causes: list[str]                 # broad causes selecting the theme's events
    cause_counts: dict[str, list[str]] = field(default_factory=dict)        # out column -> fine causes
    cause_contains: dict[str, str] = field(default_factory=dict)            # out column -> fine-cause substring
    broad_counts: dict[str, str] = field(default_factory=dict)              # out column -> broad cause
    peaceful_col: str | None = None
    crowd_col: str | None = None
    searches: dict[str, str] = field(default_factory=dict)                  # out column -> search term
    targets: list[str] = field(default_factory=list)
    lag_source: dict[str, str] = field(default_factory=dict)                # lag stem -> column
    avg_source: dict[str, str] = field(default_factory=dict)                # 3-month avg column -> column
    columns: list[str] = field(default_factory=list)


LABOR = Theme(
    name="labor_employment",
    prefix="labor",
    causes=["labor_workers_rights"],
    cause_counts={
        "teacher_strikes": ["teacher_strike"],
        "public_wage_disputes": ["public_sector_wage_dispute"],
        "private_wage_disputes": ["private_sector_wage_dispute"],
        "layoff_protests": ["layoff_protest"],
        "working_conditions_protests": ["working_conditions_protest"],
        "healthcare_worker_protests": ["healthcare_worker_protest"],
    },
    cause_contains={"wage_disputes": "wage"},
    peaceful_col="peaceful_labor_protests",
    crowd_col="avg_labor_crowd_size",
    searches={"avg_unemployment_search": "unemployment", "avg_jobs_search": "jobs", "avg_employment_search": "employment"},
    targets=["unemployment_rate", "youth_unemployment_rate"],
    lag_source={"labor_events": "total_labor_events", "unemployment_search": "avg_unemployment_search"},
    avg_source={"labor_events_3mo_avg": "total_labor_events", "unemployment_search_3mo_avg": "avg_unemployment_search"},
    columns=[
        "event_month", "theme", "total_labor_events", "teacher_strikes", "wage_disputes", "public_wage_disputes",
        "private_wage_disputes", "layoff_protests", "working_conditions_protests", "healthcare_worker_protests",
        "violent_labor_events", "peaceful_labor_protests", "total_labor_fatalities", "avg_labor_crowd_size",
        "avg_unemployment_search", "avg_jobs_search", "avg_employment_search", "unemployment_rate",
        "youth_unemployment_rate", "labor_events_lag1", "labor_events_lag2", "labor_events_lag3",
        "unemployment_search_lag1", "unemployment_search_lag2", "unemployment_search_lag3",
        "labor_events_3mo_avg", "unemployment_search_3mo_avg",
    ],
)

ECONOMIC = Theme(
    name="economic_conditions",
    prefix="economic",
    causes=["economic_grievances"],
    cause_counts={
        "fuel_price_protests": ["fuel_price_protest"],
        "inflation_protests": ["inflation_protest"],
        "tax_protests": ["tax_increase_opposition"],
        "subsidy_protests": ["subsidy_removal_protest"],
        "cost_living_protests": ["cost_of_living_protest"],
        "utility_protests": ["utility_bill_protest"],
        "poverty_complaints": ["poverty_complaint"],
    },
    peaceful_col="peaceful_economic_protests",
    crowd_col="avg_economic_crowd_size",
    searches={
        "avg_inflation_search": "inflation", "avg_prices_search": "prices",
        "avg_cost_living_search": "cost of living", "avg_fuel_search": "fuel prices",
    },
    targets=["inflation_rate", "gdp_growth_rate"],
    lag_source={"economic_events": "total_economic_events", "inflation_search": "avg_inflation_search"},
    avg_source={"economic_events_3mo_avg": "total_economic_events", "inflation_search_3mo_avg": "avg_inflation_search"},
    columns=[
        "event_month", "theme", "total_economic_events", "fuel_price_protests", "inflation_protests", "tax_protests",
        "subsidy_protests", "cost_living_protests", "utility_protests", "poverty_complaints",
        "violent_economic_events", "peaceful_economic_protests", "total_economic_fatalities",
        "avg_economic_crowd_size", "avg_inflation_search", "avg_prices_search", "avg_cost_living_search",
        "avg_fuel_search", "inflation_rate", "gdp_growth_rate", "economic_events_lag1", "economic_events_lag2",
        "economic_events_lag3", "inflation_search_lag1", "inflation_search_lag2", "inflation_search_lag3",
        "economic_events_3mo_avg", "inflation_search_3mo_avg",
    ],
)

POLITICAL = Theme(
    name="political_stability",
    prefix="political",
    causes=["government_policy", "palestinian_solidarity"],
    broad_counts={"policy_events": "government_policy", "solidarity_events": "palestinian_solidarity"},
    searches={"avg_parliament_search": "parliament", "avg_elections_search": "elections"},
    lag_source={"political_events": "total_political_events"},
    avg_source={"political_events_3mo_avg": "total_political_events"},
    columns=[
        "event_month", "theme", "total_political_events", "policy_events", "solidarity_events",
        "violent_political_events", "total_political_fatalities", "avg_parliament_search", "avg_elections_search",
        "political_events_lag1", "political_events_lag2", "political_events_lag3", "political_events_3mo_avg",
    ],
)


# Regional identity: solidarity with neighbouring populations and clan/tribal disputes, against
# search interest in refugees and border crossings.
REGIONAL = Theme(
    name="regional_identity",
    prefix="regional",
    causes=["palestinian_solidarity", "tribal_violence"],
    cause_counts={"gaza_solidarity_events": ["gaza_solidarity"], "clan_dispute_events": ["clan_dispute"]},
    broad_counts={"solidarity_events": "palestinian_solidarity", "tribal_events": "tribal_violence"},
    peaceful_col="peaceful_regional_protests",
    crowd_col="avg_regional_crowd_size",
    searches={"avg_refugees_search": "refugees", "avg_border_search": "border crossing"},
    lag_source={"regional_events": "total_regional_events", "refugees_search": "avg_refugees_search"},
    avg_source={"regional_events_3mo_avg": "total_regional_events", "refugees_search_3mo_avg": "avg_refugees_search"},
    columns=[
        "event_month", "theme", "total_regional_events", "solidarity_events", "tribal_events", "gaza_solidarity_events",
        "clan_dispute_events", "violent_regional_events", "peaceful_regional_protests", "total_regional_fatalities",
        "avg_regional_crowd_size", "avg_refugees_search", "avg_border_search", "regional_events_lag1",
        "regional_events_lag2", "regional_events_lag3", "refugees_search_lag1", "refugees_search_lag2",
        "refugees_search_lag3", "regional_events_3mo_avg", "refugees_search_3mo_avg",
    ],
)

def theme_monthly(theme: Theme, events: DataFrame, causes: DataFrame, trends: DataFrame, econ: DataFrame | None) -> DataFrame:
    """Theme feature table on the month spine of all cleaned events.

    ``events`` cleaned events; ``causes`` one (primary_cause, specific_cause) per labelled event;
    ``trends`` national cleaned points; ``econ`` monthly economics (targets).  Theme events are
    selected from the labels first, so only the theme's share of events reaches the join.
    """
    ev_month = events.select("event_id_cnty", month_start("event_date").alias("event_month"),
                             "event_type", "fatalities", "crowd_size_int", "is_violent", "is_peaceful_protest")
    spine = month_spine(ev_month, "event_month")
    picked = causes.where(F.col("primary_cause").isin(theme.causes)).select("event_id_cnty", "primary_cause", "specific_cause")
    te = ev_month.join(picked, "event_id_cnty")
    p = theme.prefix
    aggs = [F.count(F.lit(1)).alias(f"total_{p}_events")]
    for out, fine in theme.cause_counts.items():
        aggs.append(F.count(F.when(F.col("specific_cause").isin(fine), 1)).alias(out))
    for out, sub in theme.cause_contains.items():
        aggs.append(F.count(F.when(F.col("specific_cause").contains(sub), 1)).alias(out))
    for out, broad in theme.broad_counts.items():
        aggs.append(F.count(F.when(F.col("primary_cause") == broad, 1)).alias(out))
    aggs.append(F.count(F.when(F.col("is_violent"), 1)).alias(f"violent_{p}_events"))
    if theme.peaceful_col:
        aggs.append(F.count(F.when(F.col("is_peaceful_protest"), 1)).alias(theme.peaceful_col))
    aggs.append(F.sum("fatalities").alias(f"total_{p}_fatalities"))
    if theme.crowd_col:
        aggs.append(F.avg("crowd_size_int").cast("double").alias(theme.crowd_col))
    monthly = te.groupBy("event_month").agg(*aggs)

    terms = list(theme.searches.values())
    tr = trends.where(F.col("search_term").isin(terms)).groupBy(month_start("event_date").alias("event_month")).agg(
        *[F.avg(F.when(F.col("search_term") == term, F.col("trend_score"))).cast("double").alias(out)
          for out, term in theme.searches.items()]
    )
    out = spine.join(monthly, "event_month", "left").join(tr, "event_month", "left")
    if theme.targets and econ is not None:
        out = out.join(econ.select("event_month", *theme.targets), "event_month", "left")
    counts = [c for c in monthly.columns if c != "event_month" and c != theme.crowd_col]
    out = out.fillna(0, subset=counts)
    out = add_lags(out, "event_month", theme.lag_source)
    out = add_rolling_avg(out, "event_month", theme.avg_source)
    out = out.withColumn("theme", F.lit(theme.name))
    return out.select(*[F.col(c).cast("long") if c in counts or (c.endswith(("_lag1", "_lag2", "_lag3")) and "events" in c)
                        else F.col(c) for c in theme.columns])


# Cleaned event columns the theme tables read.
THEME_EVENT_COLUMNS = ["event_id_cnty", "event_date", "event_month", "event_type", "fatalities", "crowd_size_int",
                       "is_violent", "is_peaceful_protest"]


def _theme_inputs(t: Tables, columns: list[str] = THEME_EVENT_COLUMNS):
    ev = clean_events(t.conflict_events, columns=columns)
    return (ev, event_cause_labels(t.event_labels),
            national_trends(clean_search_trends(t.search_trends)), econ_monthly(t.econ_quarterly))


def theme_from_raw(theme: Theme, t: Tables) -> DataFrame:
    return theme_monthly(theme, *_theme_inputs(t))


def combined_themes(labor: DataFrame, econ: DataFrame) -> DataFrame:
    """Full outer combination of the labor and economic tables with distress and alert features."""
    l_cols = ["total_labor_events", "teacher_strikes", "wage_disputes", "layoff_protests", "violent_labor_events",
              "avg_unemployment_search", "labor_events_lag1", "unemployment_rate"]
    e_cols = ["total_economic_events", "fuel_price_protests", "violent_economic_events", "avg_inflation_search",
              "economic_events_lag1", "inflation_rate", "gdp_growth_rate"]
    j = labor.select("event_month", *l_cols).join(econ.select("event_month", *e_cols), "event_month", "full")
    counts = ["total_labor_events", "teacher_strikes", "wage_disputes", "layoff_protests", "violent_labor_events",
              "total_economic_events", "fuel_price_protests", "violent_economic_events"]
    j = j.fillna(0, subset=counts)
    distress = F.col("total_labor_events") + F.col("total_economic_events")
    alert = (
        F.coalesce((F.col("avg_unemployment_search") > 70) & (F.col("total_labor_events") > 10), F.lit(False))
        | F.coalesce((F.col("avg_inflation_search") > 70) & (F.col("total_economic_events") > 10), F.lit(False))
    )
    m = F.col("event_month")
    return j.select(
        "event_month", "total_labor_events", "teacher_strikes", "wage_disputes", "layoff_protests",
        "violent_labor_events", "avg_unemployment_search", "labor_events_lag1", "total_economic_events",
        "fuel_price_protests", "violent_economic_events", "avg_inflation_search", "economic_events_lag1",
        distress.cast("long").alias("total_distress_events"),
        (F.coalesce("avg_unemployment_search", F.lit(0.0)) + F.coalesce("avg_inflation_search", F.lit(0.0))).alias(
            "combined_search_intensity"),
        F.when(distress == 0, F.lit(0.0)).otherwise(
            (F.col("violent_labor_events") + F.col("violent_economic_events")) / distress).cast("double").alias(
            "violence_ratio"),
        F.when(alert, 1).otherwise(0).cast("int").alias("high_alert_flag"),
        F.col("unemployment_rate").alias("target_unemployment_rate"),
        F.col("inflation_rate").alias("target_inflation_rate"),
        F.col("gdp_growth_rate").alias("target_gdp_growth"),
        F.month(m).alias("month_num"), F.quarter(m).alias("quarter_num"), F.year(m).alias("year_num"),
    )


def combined_from_raw(t: Tables) -> DataFrame:
    inputs = _theme_inputs(t)
    return combined_themes(theme_monthly(LABOR, *inputs), theme_monthly(ECONOMIC, *inputs))


# ---------------------------------------------------------------- jobs (spark, base_dir)

def theme_labor_monthly_job(spark: SparkSession, base_dir: str) -> DataFrame:
    out = theme_from_raw(LABOR, Tables(spark, base_dir))
    return store.write_and_read(out, f"{store.fresh_root(spark, 'themes')}/theme_labor_employment")


def theme_economic_monthly_job(spark: SparkSession, base_dir: str) -> DataFrame:
    out = theme_from_raw(ECONOMIC, Tables(spark, base_dir))
    return store.write_and_read(out, f"{store.fresh_root(spark, 'themes')}/theme_economic_conditions")


def political_stability_monthly_job(spark: SparkSession, base_dir: str) -> DataFrame:
    return theme_from_raw(POLITICAL, Tables(spark, base_dir))


def regional_identity_monthly_job(spark: SparkSession, base_dir: str) -> DataFrame:
    return theme_from_raw(REGIONAL, Tables(spark, base_dir))


def combined_themes_monthly_job(spark: SparkSession, base_dir: str) -> DataFrame:
    out = combined_from_raw(Tables(spark, base_dir))
    return store.write_and_read(out, f"{store.fresh_root(spark, 'themes')}/ml_combined_economic_themes")
