"""Rebuild every stored layer in dependency order: raw loads, cleaned tables, summaries, statistics."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from civicpulse.plans import causes, clean, indicators, loads, quality, statistics, themes, weekly
from civicpulse.sources import store
from civicpulse.sources.tables import Tables


def refresh_all_layers(spark: SparkSession, base_dir: str, root: str) -> DataFrame:
    """Write every layer under ``root``; return one row per stored table with its row count and path."""
    t = Tables(spark, base_dir)
    written: list[tuple[str, str]] = []

    def keep(name: str, df: DataFrame, partition_by=None) -> DataFrame:
        path = store.write_version(df, f"{root}/{name}", partition_by)
        written.append((name, path))
        return spark.read.parquet(path)

    # raw loads
    events_raw = loads.load_events(t.conflict_events, f"{root}/bronze_conflict_events")
    written.append(("bronze_conflict_events", store.current_path(spark, f"{root}/bronze_conflict_events")))
    keep("bronze_search_trends", loads.append_trends(t.search_trends, loads.flatten_trend_payloads(t.trend_payloads)))
    keep("bronze_boundaries", loads.load_boundaries(t.boundaries))
    indicators.load_world_indicators(t.world_indicators, root)
    for name in ("worldbank_long", "worldbank_wide"):
        written.append((name, store.current_path(spark, f"{root}/{name}")))
    # cleaned layer
    ev = keep("clean_events", clean.clean_events(events_raw, unique=True).select(*clean.CLEAN_EVENT_COLUMNS))
    trends = keep("clean_search_trends", clean.clean_search_trends(spark.read.parquet(dict(written)["bronze_search_trends"])))
    media = keep("clean_media_topics", clean.clean_media_topics(t.media_topics))
    econ = keep("econ_monthly", clean.econ_monthly(t.econ_quarterly))
    labels = keep("event_cause_labels", clean.event_cause_labels(t.event_labels))
    keep("event_causes", causes.classify_primary_cause(ev, labels, f"{root}/cause_model")[0])
    # summary tables
    nat = clean.national_trends(trends)
    wk = keep("weekly_indicators", weekly.weekly_indicators(ev, media, nat))
    labor = keep("theme_labor_employment", themes.theme_monthly(themes.LABOR, ev, labels, nat, econ))
    eco = keep("theme_economic_conditions", themes.theme_monthly(themes.ECONOMIC, ev, labels, nat, econ))
    keep("theme_political_stability", themes.theme_monthly(themes.POLITICAL, ev, labels, nat, econ))
    combined = keep("ml_combined_economic_themes", themes.combined_themes(labor, eco))
    keep("quarterly_events_economics", weekly.quarterly_events_economics(wk, econ))
    keep("correlation_summary", statistics.correlation_summary(statistics.lagged_regression(combined)))
    keep("ingest_quality", quality.ingest_quality_report(t.conflict_events, __import__("datetime").date.today().isoformat()))
    rows = [(n, p) for n, p in written if p]
    out = None
    for name, path in rows:
        part = spark.read.parquet(path).agg(F.count(F.lit(1)).alias("row_count")).select(
            F.lit(name).alias("table_name"), "row_count", F.lit(path).alias("path"))
        out = part if out is None else out.unionByName(part)
    return out


def refresh_all_layers_job(spark: SparkSession, base_dir: str) -> DataFrame:
    return refresh_all_layers(spark, base_dir, store.fresh_root(spark, "refresh"))
