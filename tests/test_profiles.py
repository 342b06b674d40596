"""Column profiles of two snapshots against plain Python."""

import math

import pytest
from pyspark.sql import functions as F

from civicpulse.plans import quality


def profile(rows, name):
    values = [r[name] for r in rows]
    known = [v for v in values if v is not None]
    numbers = [v for v in known if isinstance(v, (int, float)) and not isinstance(v, bool)]
    return 100 * (len(values) - len(known)) / len(values) if values else None, len(set(known)), math.fsum(numbers) / len(numbers) if numbers else None


@pytest.mark.parametrize("table", ["sf0.01", "odd"])
def test_drift_equals_plain_python(spark, data_dir, table):
    raw = spark.read.parquet(f"{data_dir}/{table}/conflict_events.parquet")
    rows = raw.collect()
    cut = sorted(r.timestamp for r in rows if r.timestamp is not None)[len(rows) // 3]
    found = {r.column_name: r for r in quality.table_profile_drift_job(spark, f"{data_dir}/{table}", cut).collect()}
    assert set(found) == set(raw.columns)
    before = [r for r in rows if r.timestamp is not None and r.timestamp < cut]
    for name, r in found.items():
        old, new = profile(before, name), profile(rows, name)
        assert (r.old_null_pct, r.old_distinct, r.old_mean) == pytest.approx(old), name
        assert (r.new_null_pct, r.new_distinct, r.new_mean) == pytest.approx(new), name
        assert r.distinct_change == new[1] - old[1]
        assert r.mean_change == (None if None in (old[2], new[2]) else pytest.approx(new[2] - old[2], abs=1e-6))


def test_empty_snapshots_and_signed_zeros(spark):
    rows = spark.createDataFrame([(0.0, "a"), (-0.0, None), (float("nan"), "a")], "x double, `a.b` string")
    sides = {"old": F.lit(False), "new": F.lit(True)}
    found = {r.column_name: r for r in quality.column_profiles(rows, sides).collect()}
    assert (found["x"].old_null_pct, found["x"].old_distinct, found["x"].old_mean, found["x"].new_distinct) == (None, 0, None, 2)
    assert found["a.b"].new_null_pct == pytest.approx(100 / 3) and found["a.b"].new_distinct == 1
    none = quality.column_profiles(rows.limit(0), sides).collect()
    assert {(r.column_name, r.new_null_pct, r.new_distinct, r.new_mean) for r in none} == {("x", None, 0, None), ("a.b", None, 0, None)}
