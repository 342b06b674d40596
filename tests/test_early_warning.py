"""Trend, season, forecasts, alerts and networks against plain Python."""

import datetime as dt
import re
from collections import Counter, defaultdict
from itertools import combinations
from statistics import median

import pytest
from pyspark.sql import functions as F

from civicpulse.plans import actors, early_warning, weekly
from civicpulse.plans.clean import clean_events
from civicpulse.sources.tables import Tables

FOLDERS = pytest.mark.parametrize("folder", ["sf0.01", "odd"])


def sunday(day):
    return day - dt.timedelta((day.weekday() + 1) % 7)


def reported(spark, data_dir, folder):
    rows = clean_events(Tables(spark, f"{data_dir}/{folder}").conflict_events, columns=["event_date", "governorate_name", "timestamp"]).collect()
    return [r for r in rows if r.event_date <= dt.datetime.fromtimestamp(r.timestamp, dt.timezone.utc).date()]


@FOLDERS
def test_decomposition(spark, data_dir, folder):
    counts = Counter(sunday(r.event_date) for r in reported(spark, data_dir, folder))
    days = [min(counts) + dt.timedelta(7 * i) for i in range((max(counts) - min(counts)).days // 7 + 1)]
    y = [counts[d] for d in days]
    trend = [(y[t - 26] / 2 + sum(y[t - 25 : t + 26]) + y[t + 26] / 2) / 52 if 26 <= t < len(y) - 26 else None for t in range(len(y))]
    own = [[y[t] - trend[t] for t in range(p, len(y), 52) if trend[t] is not None] for p in range(52)]
    own = [sum(x) / len(x) for x in own]
    got = early_warning.weekly_event_decomposition_job(spark, f"{data_dir}/{folder}").orderBy("week_start_date").collect()
    assert [(r.week_start_date, r.total_events) for r in got] == list(zip(days, y, strict=True))
    for t, r in enumerate(got):
        seasonal = own[t % 52] - sum(own) / 52
        assert r.seasonal == pytest.approx(seasonal, abs=1e-9)
        assert (r.trend, r.remainder) == ((None, None) if trend[t] is None else pytest.approx((trend[t], y[t] - trend[t] - seasonal), abs=1e-9))


def test_decomposition_of_short_series(spark):
    weeks = lambda n: spark.createDataFrame([(dt.date(2020, 1, 5) + dt.timedelta(7 * i), i % 5) for i in range(n)], "week_start_date date, total_events long")
    assert early_warning.decompose_weeks(weeks(103)).where("trend is not null or seasonal is not null or remainder is not null").count() == 0
    assert early_warning.decompose_weeks(weeks(104)).where("trend is not null").count() == 52
    assert early_warning.decompose_weeks(weeks(0)).count() == 0


@FOLDERS
def test_forecasts(spark, data_dir, folder):
    counts, days = defaultdict(Counter), set()
    for r in reported(spark, data_dir, folder):
        if r.governorate_name is not None:
            counts[r.governorate_name][sunday(r.event_date)] += 1
            days.add(sunday(r.event_date))
    days = [min(days) + dt.timedelta(7 * i) for i in range((max(days) - min(days)).days // 7 + 1)]
    cut = len(days) - len(days) // 5
    last = lambda g, t, n: median(counts[g][d] for d in days[max(0, t - n) : t])
    errors = {n: sum(abs(counts[g][days[t]] - last(g, t, n)) for g in counts for t in range(1, cut)) for n in early_warning.FORECAST_WINDOWS}
    best = min(errors, key=errors.get)
    expected = {(g, d): (counts[g][d], last(g, t, best)) for g in counts for t, d in enumerate(days) if t >= cut}
    expected |= {(g, days[-1] + dt.timedelta(7)): (None, last(g, len(days), best)) for g in counts}
    got = early_warning.forecast_governorate_events_job(spark, f"{data_dir}/{folder}").collect()
    assert {(r.governorate_name, r.week_start_date): (r.actual_events, r.predicted_events) for r in got} == expected


@pytest.mark.parametrize("until", ["2018-06-30", "2020-12-31", "2023-03-31", "2025-06-30"])
def test_forecasts_beat_the_week_before(spark, data_dir, until):
    events = early_warning.reported_events(Tables(spark, f"{data_dir}/sf0.01").conflict_events, ["governorate_name"]).where((F.col("event_date") <= until) & F.col("governorate_name").isNotNull())
    _, report = early_warning.forecast_weeks(early_warning.weekly_counts(events, ["governorate_name"]).cache(), "governorate_name")
    r = report.first()
    assert r.n_forecasts > 0 and r.error <= r.error_of_week_before


def test_forecast_of_few_weeks(spark):
    weeks = spark.createDataFrame([("a", dt.date(2020, 1, 5), 3)], "g string, week_start_date date, total_events long")
    forecasts, report = early_warning.forecast_weeks(weeks, "g")
    assert [tuple(r) for r in forecasts.collect()] == [("a", dt.date(2020, 1, 12), None, 3.0)] and report.first().n_forecasts == 0
    assert early_warning.forecast_weeks(weeks.limit(0), "g")[0].count() == 0


@FOLDERS
def test_alert_backtest(spark, data_dir, folder):
    table = weekly.weekly_from_raw(Tables(spark, f"{data_dir}/{folder}")).cache()
    alerts = {r.week_start_date: r.n_alerts for r in weekly.weekly_alerts(table).collect()}
    y = {r.week_start_date: r.total_events for r in table.collect() if r.avg_trend_score is not None and r.avg_media_tone is not None}
    found = defaultdict(list)
    for d, n in y.items():
        after = [y.get(d + dt.timedelta(7 * k)) for k in (1, 2)]
        if None not in after:
            found[alerts.get(d, 0)].append(max(after) > 1.5 * n)
    share = sum(map(sum, found.values())) / max(1, sum(map(len, found.values())))
    expected = {k: (len(v), sum(v), pytest.approx(sum(v) / len(v)), pytest.approx(sum(v) / len(v) / share) if share else None) for k, v in found.items()}
    assert {r.n_alerts: tuple(r)[1:] for r in early_warning.alert_backtest(table).collect()} == expected


@FOLDERS
def test_actor_network(spark, data_dir, folder):
    raw = Tables(spark, f"{data_dir}/{folder}").conflict_events
    events = clean_events(raw, columns=["event_id_cnty", "event_date", "fatalities", "actor1"], extra=["actor2", "assoc_actor_1", "assoc_actor_2"]).collect()
    alone, pairs = Counter(), defaultdict(list)
    for r in events:
        names = {n.strip() for n in [r.actor1 or "", r.actor2 or "", *(r.assoc_actor_1 or "").split(";"), *(r.assoc_actor_2 or "").split(";")]} - {""}
        alone.update(names)
        for pair in combinations(sorted(names), 2):
            pairs[pair].append(r)
    expected = {(a, b): (len(v), sum(r.fatalities for r in v), min(r.event_date for r in v), max(r.event_date for r in v), len(v) / (alone[a] + alone[b] - len(v))) for (a, b), v in pairs.items()}
    assert {(r.actor_a, r.actor_b): tuple(r)[2:] for r in actors.actor_network(raw).collect()} == expected


@FOLDERS
def test_search_terms(spark, data_dir, folder):
    t = Tables(spark, f"{data_dir}/{folder}")
    key = lambda r: (r.search_theme, r.search_term and re.sub("[A-Z]", lambda m: m[0].lower(), r.search_term.strip(" ")), r.search_language)
    points, payloads = defaultdict(list), Counter(key(r) for r in t.trend_payloads.drop("fetched_at").collect())
    for r in t.search_trends.collect():
        points[key(r)].append(r.event_date)
    expected = {}
    for k in {*points, *payloads}:
        days = [d for d in points.get(k, []) if d]
        expected[k] = (len(points.get(k, [])), payloads[k], min(days, default=None), max(days, default=None))
    got = weekly.search_term_dimension_job(spark, f"{data_dir}/{folder}").collect()
    assert {tuple(r)[:3]: tuple(r)[3:] for r in got} == expected and len(got) == len(expected)
