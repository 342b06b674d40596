import math

import pytest
from pyspark.sql import functions as F

from civicpulse.functions.stats import pearson_p_value
from civicpulse.operators.correlation import pair_stats, regression_stats


def test_p_value_closed_forms():
    # df = 1: p = 1 - 2*atan(|t|)/pi ; df = 2: p = 1 - |t| / sqrt(2 + t^2)
    for r, n in [(0.5, 3), (0.9, 3), (-0.3, 3)]:
        t = abs(r) * math.sqrt((n - 2) / (1 - r * r))
        assert pearson_p_value(r, n) == pytest.approx(1 - 2 * math.atan(t) / math.pi, rel=1e-9)
    for r in (0.2, 0.7, -0.95):
        t = abs(r) * math.sqrt(2 / (1 - r * r))
        assert pearson_p_value(r, 4) == pytest.approx(1 - t / math.sqrt(2 + t * t), rel=1e-9)
    assert pearson_p_value(1.0, 10) == 0.0
    assert math.isnan(pearson_p_value(0.5, 2))


def test_pair_stats_gates(spark):
    rows = [(float(i), 2.0 * i + 1, 5.0, None if i % 4 == 0 else float(i * i)) for i in range(12)]
    df = spark.createDataFrame(rows, "a double, b double, c double, d double")
    out = {(r.x, r.y): r for r in pair_stats(df, [("a", "b", F.col("a"), F.col("b")), ("a", "c", F.col("a"), F.col("c")),
                                                   ("a", "d", F.col("a"), F.col("d"))], 10).collect()}
    assert out[("a", "b")].r == pytest.approx(1.0) and out[("a", "b")].n == 12
    assert out[("a", "c")].r is None  # constant side
    assert out[("a", "d")].n == 9 and out[("a", "d")].r is None  # fewer than 10 pairs
    reg = regression_stats(df, [("a", "b", F.col("a"), F.col("b"))], 3).first()
    assert reg.slope == pytest.approx(2.0) and reg.intercept == pytest.approx(1.0) and reg.r2 == pytest.approx(1.0)


def test_weekly_correlation_matrix_against_numpy(spark, data_dir):
    import numpy as np

    from civicpulse.plans import statistics, weekly
    from civicpulse.sources.tables import Tables

    wk = weekly.weekly_from_raw(Tables(spark, f"{data_dir}/sf0.01"))
    rows = wk.select(*statistics.WEEKLY_VARIABLES).collect()
    got = statistics.correlation_matrix(wk, statistics.WEEKLY_VARIABLES, min_n=10).collect()
    assert len(got) == 15
    for g in got:
        pairs = [(r[g.x], r[g.y]) for r in rows if r[g.x] is not None and r[g.y] is not None]
        assert g.n == len(pairs)
        x, y = (np.array(v, dtype=float) for v in zip(*pairs))
        if g.r is None:
            assert len(pairs) < 10 or x.std() == 0 or y.std() == 0
        else:
            assert math.isclose(g.r, float(np.corrcoef(x, y)[0, 1]), rel_tol=1e-9, abs_tol=1e-12)
