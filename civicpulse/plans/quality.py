"""Data-quality checks and reports across the raw and derived layers.

A check returns the violating rows (or one status row); an empty result means it passed.
Every report is a single aggregate pass per table, unpivoted to rows with ``inline``.
``as_of`` defaults to the current date, so monitoring runs measure age against today.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from civicpulse.functions.dates import epoch_to_date, iso_date
from civicpulse.operators.aggregates import attach_scalar
from civicpulse.plans.clean import clean_events, clean_media_topics, clean_search_trends, econ_monthly
from civicpulse.sources import store
from civicpulse.sources.tables import RAW_TABLES, Tables

EVENT_TYPES = ["Protests", "Riots", "Strategic developments", "Violence against civilians", "Battles",
               "Explosions/Remote violence"]
DISORDER_TYPES = ["Demonstrations", "Political violence", "Strategic developments"]
QUARTERS = ["Q1", "Q2", "Q3", "Q4"]
ECON_METRIC_NAMES = ["gdp_growth", "unemployment", "youth_unemployment", "inflation_avg_qtr"]
LANGUAGES = ["en", "ar"]

COMPLETENESS_FIELDS = ["actor1", "actor2", "governorate_name", "location", "latitude", "longitude", "notes",
                       "sub_event_type", "tags"]
CRITICAL_FIELDS = ["event_id_cnty", "event_date", "event_type", "fatalities"]


def _today() -> str:
    return dt.date.today().isoformat()


def _rows(items: list[tuple]) -> F.Column:
    return F.array(*[F.struct(*cols) for cols in items])


def null_profile(df: DataFrame) -> DataFrame:
    """Null count and percentage for every column (empty text is not null), in one pass."""
    agg = df.agg(F.count(F.lit(1)).alias("_n"), *[F.count(F.when(F.col(f"`{c}`").isNull(), 1)).alias(f"_c{i}")
                                                   for i, c in enumerate(df.columns)])
    rows = _rows([(F.lit(c).alias("column_name"), F.col("_n").alias("total_rows"), F.col(f"_c{i}").alias("null_count"))
                  for i, c in enumerate(df.columns)])
    out = agg.select(F.inline(rows))
    return out.withColumn("null_pct", F.when(F.col("total_rows") > 0, 100.0 * F.col("null_count") / F.col("total_rows")))


def field_completeness(ev: DataFrame, fields=COMPLETENESS_FIELDS) -> DataFrame:
    agg = ev.agg(F.count(F.lit(1)).alias("_n"), *[F.count(F.col(f)).alias(f"_c{i}") for i, f in enumerate(fields)])
    rows = _rows([(F.lit(f).alias("field"), F.col("_n").alias("total"), F.col(f"_c{i}").alias("non_null"))
                  for i, f in enumerate(fields)])
    out = agg.select(F.inline(rows))
    return out.select("field", "total", "non_null", (F.col("total") - F.col("non_null")).alias("null_count"),
                      F.when(F.col("total") > 0, 100.0 * F.col("non_null") / F.col("total")).alias("pct_complete"))


def row_counts(tables: dict[str, DataFrame]) -> DataFrame:
    """Row counts of many tables as one DataFrame (one Spark job, a stage per table)."""
    parts = [df.agg(F.count(F.lit(1)).alias("row_count")).select(F.lit(name).alias("table_name"), "row_count")
             for name, df in tables.items()]
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def event_date_sanity(raw: DataFrame, ev: DataFrame, as_of: str, max_age_days: int = 3650) -> DataFrame:
    a = F.lit(as_of).cast("date")

    def issues(dates: DataFrame, layer: str) -> DataFrame:
        d = F.col("d")
        issue = F.when(d > a, "future").when(d < F.date_sub(a, max_age_days), "too_old")
        return dates.where(d.isNotNull()).groupBy(issue.alias("issue")).agg(
            F.count(F.lit(1)).alias("n_rows"), F.min(d).alias("min_date"), F.max(d).alias("max_date")
        ).where(F.col("issue").isNotNull()).select(F.lit(layer).alias("layer"), "issue", "n_rows", "min_date", "max_date")

    return issues(raw.select(iso_date("event_date").alias("d")), "raw").unionByName(
        issues(ev.select(F.col("event_date").alias("d")), "clean"))


def data_staleness(ev: DataFrame, trends: DataFrame, media: DataFrame, as_of: str, threshold_days: int = 30) -> DataFrame:
    a = F.lit(as_of).cast("date")

    def latest(df: DataFrame, col: str, name: str) -> DataFrame:
        return df.where(F.col(col) <= a).agg(F.max(col).alias("latest_date")).select(F.lit(name).alias("source_name"), "latest_date")

    u = latest(ev, "event_date", "clean_events").unionByName(latest(trends, "event_date", "clean_search_trends")).unionByName(
        latest(media, "article_date", "clean_media_topics"))
    days = F.datediff(a, F.col("latest_date"))
    return u.select("source_name", "latest_date", days.alias("days_old"), (days > threshold_days).alias("is_stale"),
                    F.when(days > threshold_days, "stale").when(days.isNotNull(), "fresh").alias("message"))


def _count_dups(df: DataFrame, keys: list[str]) -> DataFrame:
    return df.groupBy(*keys).count().where(F.col("count") > 1).agg(F.count(F.lit(1)).alias("n"))


def end_to_end_status(t: Tables) -> DataFrame:
    """Cross-layer checks; one row per failing check with the number of violating rows or groups."""
    from civicpulse.plans.themes import ECONOMIC, LABOR, THEME_EVENT_COLUMNS, _theme_inputs, combined_themes, theme_monthly
    from civicpulse.plans.weekly import WEEKLY_EVENT_COLUMNS, weekly_indicators

    raw = t.conflict_events
    inputs = _theme_inputs(t, sorted(set(THEME_EVENT_COLUMNS + WEEKLY_EVENT_COLUMNS)))
    ev, _, nat, econ = inputs
    trends = clean_search_trends(t.search_trends)
    weekly = weekly_indicators(ev, clean_media_topics(t.media_topics), nat)
    labor, econ_theme = theme_monthly(LABOR, *inputs), theme_monthly(ECONOMIC, *inputs)
    combined = combined_themes(labor, econ_theme)
    n_clean = ev.agg(F.count(F.lit(1)).alias("n"))
    raw_ids = raw.agg(F.count_distinct("event_id_cnty").alias("n"))
    checks = [
        ("clean_events_not_empty", n_clean.select(F.when(F.col("n") == 0, 1).otherwise(0).alias("n"))),
        ("clean_le_raw_events", attach_scalar(n_clean.withColumnRenamed("n", "c"), raw_ids.withColumnRenamed("n", "r"))
         .select(F.when(F.col("c") > F.col("r"), F.col("c") - F.col("r")).otherwise(0).alias("n"))),
        ("clean_event_ids_unique", _count_dups(ev, ["event_id_cnty"])),
        ("clean_trends_unique", _count_dups(trends, ["geography", "event_date", "search_term"])),
        ("econ_monthly_months_unique", _count_dups(econ, ["event_month"])),
        ("weekly_unique_weeks", _count_dups(weekly, ["week_start_date"])),
        ("weekly_events_match", attach_scalar(weekly.agg(F.sum("total_events").alias("w")),
            ev.where(F.col("event_date") >= F.lit("2020-01-01").cast("date")).agg(F.count(F.lit(1)).alias("e")))
         .select(F.abs(F.coalesce("w", F.lit(0)) - F.col("e")).alias("n"))),
        ("themes_months_unique", _count_dups(labor, ["event_month"]).unionByName(_count_dups(econ_theme, ["event_month"]))
         .agg(F.sum("n").alias("n"))),
        ("combined_alert_binary", combined.where(~F.col("high_alert_flag").isin(0, 1)).agg(F.count(F.lit(1)).alias("n"))),
        ("violence_ratio_range", combined.where(~F.col("violence_ratio").between(0, 1)).agg(F.count(F.lit(1)).alias("n"))),
    ]
    out = None
    for name, df in checks:
        part = df.select(F.lit(name).alias("check_name"), F.col("n").cast("long").alias("failing_count"))
        out = part if out is None else out.unionByName(part)
    return out.where(F.col("failing_count") > 0).select("check_name", F.lit("FAIL").alias("status"), "failing_count")


def accepted_values_check(t: Tables) -> DataFrame:
    def bad(df, table, col, ok):
        c = F.col(col)
        return df.where(c.isNotNull() & ~ok(c)).groupBy(c.cast("string").alias("bad_value")).agg(
            F.count(F.lit(1)).alias("n_rows")).select(F.lit(table).alias("table_name"), F.lit(col).alias("column_name"),
                                                      "bad_value", "n_rows")

    ev, eq, st = t.conflict_events, t.econ_quarterly, t.search_trends
    parts = [
        bad(ev, "conflict_events", "event_type", lambda c: c.isin(EVENT_TYPES)),
        bad(ev, "conflict_events", "disorder_type", lambda c: c.isin(DISORDER_TYPES)),
        bad(eq, "econ_quarterly", "quarter", lambda c: c.isin(QUARTERS)),
        bad(eq, "econ_quarterly", "metric", lambda c: c.isin(ECON_METRIC_NAMES)),
        bad(st, "search_trends", "trend_score", lambda c: c.between(0, 100)),
        bad(st, "search_trends", "search_language", lambda c: c.isin(LANGUAGES)),
    ]
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def layer_count_consistency(raw: DataFrame, ev: DataFrame) -> DataFrame:
    r = raw.agg(F.count(F.lit(1)).alias("raw_rows"), F.count_distinct("event_id_cnty").alias("raw_distinct_ids"))
    c = ev.agg(F.count(F.lit(1)).alias("clean_rows"))
    j = attach_scalar(r, c)
    ok = (F.col("clean_rows") > 0) & (F.col("clean_rows") <= F.col("raw_distinct_ids"))
    return j.select("raw_rows", "raw_distinct_ids", "clean_rows",
                    (F.col("raw_distinct_ids") - F.col("clean_rows")).alias("dropped_ids"),
                    F.when(ok, "PASS").otherwise("FAIL").alias("status"))


def source_freshness_tiers(t: Tables, as_of: str, warn_days: int = 7, error_days: int = 30) -> DataFrame:
    a = F.lit(as_of).cast("timestamp")

    def latest(df: DataFrame, ts: F.Column, name: str) -> DataFrame:
        return df.select(ts.alias("ts")).where(F.col("ts") <= a).agg(F.max("ts").alias("latest_loaded")).select(
            F.lit(name).alias("source_name"), "latest_loaded")

    u = (latest(t.conflict_events, F.timestamp_seconds("timestamp"), "conflict_events")
         .unionByName(latest(t.search_trends, F.timestamp_seconds("timestamp"), "search_trends"))
         .unionByName(latest(t.trend_payloads, F.col("fetched_at").cast("timestamp"), "trend_payloads")))
    secs = F.unix_timestamp(a) - F.unix_timestamp("latest_loaded")
    hours = F.floor(secs / 3600).cast("long")
    status = F.when(secs > error_days * 86400, "error").when(secs > warn_days * 86400, "warn").when(secs.isNotNull(), "ok")
    return u.select("source_name", "latest_loaded", hours.alias("age_hours"), status.alias("status"))


def column_profiles(df: DataFrame, snapshots: dict[str, F.Column]) -> DataFrame:
    """Per column and snapshot: percentage of nulls, distinct non-null values, and mean of numeric columns.

    A snapshot is a condition on the rows of ``df``; snapshots may overlap.  All are profiled in one
    pass: each value is counted once with its uses in every snapshot, which reduces repeated values
    before the shuffle.  The columns are ``column_name`` and, after each snapshot's name, ``_null_pct``,
    ``_distinct`` and ``_mean``.  Without rows a column has no percentage and no mean.
    """
    def entry(f: T.StructField) -> F.Column:
        c = F.col(f"`{f.name}`")
        plain = c + F.lit(0.0).cast(f.dataType) if isinstance(f.dataType, (T.FloatType, T.DoubleType)) else c  # -0.0 equals 0.0
        number = c.cast("double") if isinstance(f.dataType, T.NumericType) else F.lit(None).cast("double")
        return F.struct(F.lit(f.name).alias("column_name"), plain.cast("string").alias("value"), number.alias("number"))

    inside = F.array(*[F.coalesce(c, F.lit(False)).cast("long") for c in snapshots.values()])
    entries = df.select(inside.alias("inside"), F.explode(F.array(*map(entry, df.schema.fields))).alias("entry"))
    uses = [F.sum(F.col("inside")[i]).alias(f"{name}_uses") for i, name in enumerate(snapshots)]
    values = entries.groupBy("entry.column_name", "entry.value").agg(F.max("entry.number").alias("number"), *uses)
    measures = []
    for name in snapshots:
        n = F.col(f"{name}_uses")
        known = F.sum(F.when(F.col("number").isNotNull(), n))
        measures += [
            F.try_divide(100.0 * F.sum(F.when(F.col("value").isNull(), n).otherwise(0)), F.sum(n)).alias(f"{name}_null_pct"),
            F.count(F.when(F.col("value").isNotNull() & (n > 0), 1)).alias(f"{name}_distinct"),
            F.try_divide(F.sum(F.when(n > 0, F.col("number") * n)), known).alias(f"{name}_mean"),
        ]
    names = df.sparkSession.createDataFrame([(c,) for c in df.columns], "column_name string")
    return names.join(values.groupBy("column_name").agg(*measures), "column_name", "left").fillna(0, [f"{name}_distinct" for name in snapshots])


def profile_drift(profiles: DataFrame) -> DataFrame:
    """Changes from the snapshot ``old`` to the snapshot ``new`` of ``column_profiles``."""
    change = lambda c: F.col(f"new_{c}") - F.col(f"old_{c}")
    return profiles.select("column_name", *[f"{s}_{c}" for c in ("null_pct", "distinct", "mean") for s in ("old", "new")],
                           *[change(c).alias(f"{c}_change") for c in ("null_pct", "distinct", "mean")])


def ingest_quality_report(raw: DataFrame, as_of: str, max_null_pct: float = 5.0) -> DataFrame:
    """One-row report on a delivered batch: size, critical null rates, duplicate ids, future and bad dates."""
    a = F.lit(as_of).cast("date")
    d = iso_date("event_date")
    nonempty = F.col("event_date").isNotNull() & (F.col("event_date") != "")
    base = raw.agg(
        F.count(F.lit(1)).alias("row_count"),
        *[F.count(F.when(F.col(c).isNull(), 1)).alias(f"_n_{c}") for c in CRITICAL_FIELDS if c != "event_date"],
        F.count(F.when(~nonempty, 1)).alias("_n_event_date"),
        F.count(F.when(d > a, 1)).alias("future_dates"),
        F.count(F.when(nonempty & d.isNull(), 1)).alias("unparsable_dates"),
    )
    dups = raw.where(F.col("event_id_cnty").isNotNull()).groupBy("event_id_cnty").count().where(F.col("count") > 1).agg(
        F.count(F.lit(1)).alias("duplicate_ids"))
    j = attach_scalar(base, dups)
    pct = {c: F.when(F.col("row_count") > 0, 100.0 * F.col(f"_n_{c}") / F.col("row_count")) for c in CRITICAL_FIELDS}
    warn = F.greatest(*[F.coalesce(p > max_null_pct, F.lit(False)) for p in pct.values()]) | (F.col("duplicate_ids") > 0) | (
        F.col("future_dates") > 0)
    empty = F.col("row_count") == 0
    return j.select(
        "row_count", *[pct[c].alias(f"null_pct_{c}") for c in CRITICAL_FIELDS], "duplicate_ids", "future_dates",
        "unparsable_dates", empty.alias("is_empty"),
        F.when(empty, "fail").when(warn, "warn").otherwise("pass").alias("status"),
    )


def schema_drift(incoming: T.StructType, stored: T.StructType | None) -> list[tuple]:
    """Differences between two schemas: (column, change, stored_type, incoming_type, severity)."""
    if stored is None:
        return []
    old = {f.name: f.dataType.simpleString() for f in stored.fields}
    new = {f.name: f.dataType.simpleString() for f in incoming.fields}
    rows = []
    for name, typ in new.items():
        if name not in old:
            rows.append((name, "new", None, typ, "warn"))
        elif old[name] != typ:
            rows.append((name, "type_changed", old[name], typ, "fail"))
    for name, typ in old.items():
        if name not in new:
            rows.append((name, "removed", typ, None, "fail"))
    return rows


DRIFT_SCHEMA = "column_name string, change string, stored_type string, incoming_type string, severity string"


def check_schema_drift(spark: SparkSession, incoming: T.StructType, stored: T.StructType | None) -> DataFrame:
    """Schema comparison as a DataFrame (metadata only: no data is read)."""
    return spark.createDataFrame(schema_drift(incoming, stored), DRIFT_SCHEMA)


class SchemaDriftError(RuntimeError):
    """Raised to block a write when a column was removed or changed type."""


def late_arrivals_report(raw: DataFrame) -> DataFrame:
    v = raw.where(F.col("event_id_cnty").isNotNull() & iso_date("event_date").isNotNull())
    first = v.groupBy("event_id_cnty").agg(F.min(F.struct("timestamp", iso_date("event_date").alias("d"))).alias("f"))
    delay = F.datediff(epoch_to_date("f.timestamp"), F.col("f.d"))
    per = first.select(F.year("f.d").alias("year"), delay.alias("delay"))
    g = per.groupBy("year").agg(
        F.count(F.lit(1)).alias("n_events"), F.count(F.when(F.col("delay") > 30, 1)).alias("late_30"),
        F.count(F.when(F.col("delay") > 365, 1)).alias("late_365"), F.max("delay").cast("int").alias("max_delay_days"),
    )
    return g.select(F.col("year").cast("int"), "n_events", "late_30", "late_365", "max_delay_days",
                    (100.0 * F.col("late_30") / F.col("n_events")).alias("pct_late_30"))


def event_revision_history(raw: DataFrame) -> DataFrame:
    """Events delivered in more than one distinct version, and what changed between versions."""
    v = raw.where(F.col("event_id_cnty").isNotNull()).distinct()
    per_ts = v.groupBy("event_id_cnty", "timestamp").agg(F.count(F.lit(1)).alias("n_at_ts"))
    g = v.groupBy("event_id_cnty").agg(
        F.count(F.lit(1)).alias("n_versions"), F.min("timestamp").alias("first_ts"), F.max("timestamp").alias("last_ts"),
        (F.count_distinct("fatalities") + F.max(F.col("fatalities").isNull().cast("int"))).alias("_nf"),
        (F.count_distinct("notes") + F.max(F.col("notes").isNull().cast("int"))).alias("_nn"),
    ).where(F.col("n_versions") > 1)
    conflict = per_ts.groupBy("event_id_cnty").agg((F.max("n_at_ts") > 1).alias("same_ts_conflict"))
    return g.join(conflict, "event_id_cnty", "left").select(
        "event_id_cnty", "n_versions", "first_ts", "last_ts", (F.col("_nf") > 1).alias("fatalities_changed"),
        (F.col("_nn") > 1).alias("notes_changed"), F.coalesce("same_ts_conflict", F.lit(False)).alias("same_ts_conflict"),
    )


# ---------------------------------------------------------------- jobs (spark, base_dir)

def null_profile_job(spark: SparkSession, base_dir: str) -> DataFrame:
    return null_profile(Tables(spark, base_dir).conflict_events)


def field_completeness_job(spark: SparkSession, base_dir: str) -> DataFrame:
    cols = [f for f in COMPLETENESS_FIELDS if f != "actor2"]
    return field_completeness(clean_events(Tables(spark, base_dir).conflict_events, extra=["actor2"], columns=cols))


def table_row_counts_job(spark: SparkSession, base_dir: str) -> DataFrame:
    from civicpulse.plans.themes import ECONOMIC, LABOR, THEME_EVENT_COLUMNS, _theme_inputs, combined_themes, theme_monthly
    from civicpulse.plans.weekly import WEEKLY_EVENT_COLUMNS, weekly_indicators

    t = Tables(spark, base_dir)
    tables = {name: getattr(t, name) for name in RAW_TABLES}
    inputs = _theme_inputs(t, sorted(set(THEME_EVENT_COLUMNS + WEEKLY_EVENT_COLUMNS)))
    ev, _, nat, econ = inputs
    media = clean_media_topics(t.media_topics)
    labor, eco = theme_monthly(LABOR, *inputs), theme_monthly(ECONOMIC, *inputs)
    tables.update({
        "clean_events": ev, "clean_search_trends": clean_search_trends(t.search_trends), "clean_media_topics": media,
        "econ_monthly": econ, "weekly_indicators": weekly_indicators(ev, media, nat),
        "theme_labor_monthly": labor, "theme_economic_monthly": eco,
        "combined_themes_monthly": combined_themes(labor, eco),
    })
    return row_counts(tables)


def event_date_sanity_job(spark: SparkSession, base_dir: str, as_of: str | None = None) -> DataFrame:
    raw = Tables(spark, base_dir).conflict_events
    return event_date_sanity(raw, clean_events(raw, columns=["event_id_cnty", "event_date"]), as_of or _today())


def data_staleness_job(spark: SparkSession, base_dir: str, as_of: str | None = None) -> DataFrame:
    t = Tables(spark, base_dir)
    return data_staleness(clean_events(t.conflict_events, columns=["event_date"]), clean_search_trends(t.search_trends),
                          clean_media_topics(t.media_topics), as_of or _today())


def end_to_end_status_job(spark: SparkSession, base_dir: str) -> DataFrame:
    return end_to_end_status(Tables(spark, base_dir))


def accepted_values_check_job(spark: SparkSession, base_dir: str) -> DataFrame:
    return accepted_values_check(Tables(spark, base_dir))


def layer_count_consistency_job(spark: SparkSession, base_dir: str) -> DataFrame:
    raw = Tables(spark, base_dir).conflict_events
    return layer_count_consistency(raw, clean_events(raw, columns=["event_id_cnty"]))


def source_freshness_tiers_job(spark: SparkSession, base_dir: str, as_of: str | None = None) -> DataFrame:
    return source_freshness_tiers(Tables(spark, base_dir), as_of or dt.datetime.now(dt.timezone.utc).strftime("%Y-%m-%d %H:%M:%S"))


def table_profile_drift_job(spark: SparkSession, base_dir: str, cut: int | None = None) -> DataFrame:
    """Profile the event table before a timestamp cut (default: its median load time) and in full.

    Both profiles are stored; the report reads the stored table.
    """
    raw = Tables(spark, base_dir).conflict_events
    if cut is None:
        cut = int(raw.agg(F.percentile_approx("timestamp", 0.5)).first()[0])
    profiles = column_profiles(raw, {"old": F.col("timestamp") < cut, "new": F.lit(True)})
    return profile_drift(store.write_and_read(profiles, f"{store.fresh_root(spark, 'profile')}/conflict_events_profile"))


def ingest_quality_report_job(spark: SparkSession, base_dir: str, as_of: str | None = None) -> DataFrame:
    return ingest_quality_report(Tables(spark, base_dir).conflict_events, as_of or _today())


def late_arrivals_report_job(spark: SparkSession, base_dir: str) -> DataFrame:
    return late_arrivals_report(Tables(spark, base_dir).conflict_events)


def event_revision_history_job(spark: SparkSession, base_dir: str) -> DataFrame:
    return event_revision_history(Tables(spark, base_dir).conflict_events)
