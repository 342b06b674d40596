"""Granger tests against plain least squares in numpy."""

import datetime as dt
import math

import numpy as np
import pytest

from civicpulse.functions.stats import f_upper_tail, pearson_p_value
from civicpulse.plans import causality
from civicpulse.plans.weekly import quarterly_from_raw, weekly_from_raw
from civicpulse.sources.tables import Tables


def plain(rows):
    weeks = {r.week_start_date: r for r in rows if r.avg_trend_score is not None and r.avg_media_tone is not None}
    out = {}
    for cause, effect in causality.CAUSALITY_PAIRS:
        for p in range(1, 5):
            back = [[weeks.get(w - dt.timedelta(7 * k)) for k in range(p + 1)] for w in weeks]
            back = [b for b in back if None not in b]
            y = np.array([b[0][effect] for b in back], float)
            own = np.array([[1, *[r[effect] for r in b[1:]]] for b in back], float).reshape(len(back), p + 1)
            both = np.hstack([own, np.array([[r[cause] for r in b[1:]] for b in back], float).reshape(len(back), p)])
            d = len(back) - 2 * p - 1
            f = None
            if d >= 1 and np.linalg.matrix_rank(both / np.maximum(np.abs(both).max(0), 1e-300)) == 2 * p + 1:
                rss = [((y - x @ np.linalg.lstsq(x, y, rcond=None)[0]) ** 2).sum() for x in (own, both)]
                f = ((rss[0] - rss[1]) / p) / (rss[1] / d) if rss[1] > 1e-9 * (y**2).sum() else None
            out[cause, effect, p] = (len(back), f)
    return out


def check(weekly):
    expected = plain(weekly.collect())
    got = {(r.cause, r.effect, r.lags): r for r in causality.granger_causality(weekly).collect()}
    assert set(got) == set(expected)
    for key, (n, f) in expected.items():
        r = got[key]
        assert r.n == n
        if f is None:
            assert r.f_stat is None and r.p_value is None and r.significant is False
        else:
            assert r.f_stat == pytest.approx(f, rel=1e-6, abs=1e-9)
            assert r.p_value == pytest.approx(f_upper_tail(f, key[2], n - 2 * key[2] - 1), rel=1e-6) and r.significant == (r.p_value < 0.05)


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_same_as_least_squares(spark, data_dir, folder):
    check(weekly_from_raw(Tables(spark, f"{data_dir}/{folder}")).cache())


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_quarterly_changes(spark, data_dir, folder):
    rows = {(r.year, r.quarter): r for r in quarterly_from_raw(Tables(spark, f"{data_dir}/{folder}")).collect()}
    value = lambda key, c: rows[key][c] if key in rows else None
    got = {(r.predictor, r.outcome): r for r in causality.quarterly_change_tests_job(spark, f"{data_dir}/{folder}").collect()}
    assert set(got) == set(causality.CHANGE_TESTS)
    for (x, y), r in got.items():
        pairs = []
        for year, quarter in rows:
            before = (year, quarter - 1) if quarter > 1 else (year - 1, 4)
            own, old = value((year, quarter), y.removesuffix("_change")), value(before, y.removesuffix("_change"))
            outcome = own if not y.endswith("_change") else None if None in (own, old) else own - old
            if None not in (outcome, value(before, x)):
                pairs.append((value(before, x), outcome))
        assert r.n == len(pairs)
        a, b = np.array(pairs, float).reshape(-1, 2).T
        if len(pairs) < 5 or a.std() == 0 or b.std() == 0:
            assert r.r is None and r.p_value is None and not r.significant
        else:
            expected = np.corrcoef(a, b)[0, 1]
            assert r.r == pytest.approx(expected, abs=1e-9)
            assert r.p_value == pytest.approx(pearson_p_value(expected, len(pairs)), rel=1e-6) and r.significant == (r.p_value < 0.05)


SCHEMA = "week_start_date date, total_events double, avg_trend_score double, total_articles double, avg_media_tone double"


def test_gaps_constants_and_exact_fits(spark):
    # made-up series: a gap, a constant series and one that follows another exactly
    rng = np.random.default_rng(3)
    x = rng.normal(size=60) * 1e6
    days = [dt.date(2020, 1, 5) + dt.timedelta(7 * i) for i in range(60)]
    rows = [(d, float(x[i]), float(x[i - 1] * 2 if i else 0), 7.0, 0.0 if i != 30 else None) for i, d in enumerate(days)]
    check(spark.createDataFrame(rows[1:], SCHEMA))
    check(spark.createDataFrame(rows[:6], SCHEMA))
    check(spark.createDataFrame([], SCHEMA))


def test_f_tail():
    # two degrees of freedom above have a closed form
    for f, d in [(0.5, 7), (3.0, 40), (12.0, 5)]:
        assert math.isclose(f_upper_tail(f, 2, d), (1 + 2 * f / d) ** (-d / 2), rel_tol=1e-12)
    assert f_upper_tail(0.0, 3, 9) == 1
