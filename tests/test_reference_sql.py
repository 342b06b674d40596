"""Spark plans against independent DuckDB statements of the same results (sf0.01 and the odd tables)."""

import math

import duckdb
import pytest

from civicpulse.plans import clean, event_reports, indicators, reference_sql
from civicpulse.sources.tables import RAW_TABLES, Tables

JOBS = {
    "governorate_share": event_reports.governorate_share_job,
    "monthly_event_counts": event_reports.monthly_event_counts_job,
    "event_type_distribution": event_reports.event_type_distribution_job,
    "interaction_counts": event_reports.interaction_counts_job,
    "event_cause_labels": clean.event_cause_labels_job,
    "indicator_describe": indicators.indicator_describe_job,
    "governorate_hotspots_monthly": event_reports.governorate_hotspots_monthly_job,
    "top_locations": event_reports.top_locations_job,
    "fatality_outliers": event_reports.fatality_outliers_job,
    "daily_event_summary": event_reports.daily_event_summary_job,
    "date_dimension": event_reports.date_dimension_job,
    "event_flags_summary": event_reports.event_flags_summary_job,
    "governorate_event_clusters": event_reports.governorate_event_clusters_job,
    "fatality_buckets": event_reports.fatality_buckets_job,
}


def _norm(v):
    if isinstance(v, float):
        return None if math.isnan(v) else v
    return v


def _rows(rows):
    return sorted((tuple(_norm(v) for v in r) for r in rows),
                  key=lambda t: repr(tuple(round(x, 4) if isinstance(x, float) else x for x in t)))


def _same(got, exp):
    assert len(got) == len(exp)
    for a, b in zip(got, exp):
        assert len(a) == len(b)
        for x, y in zip(a, b):
            assert x == y or (isinstance(x, float) and isinstance(y, float) and math.isclose(x, y, rel_tol=1e-9, abs_tol=1e-9))


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
@pytest.mark.parametrize("name", sorted(reference_sql.QUERIES))
def test_matches_reference_sql(spark, data_dir, folder, name):
    base = f"{data_dir}/{folder}"
    con = duckdb.connect()
    for t in RAW_TABLES:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{base}/{t}.parquet')")
    expected = con.execute(reference_sql.QUERIES[name]).fetchall()
    got = JOBS[name](spark, base)
    _same(_rows(got.collect()), _rows(expected))
