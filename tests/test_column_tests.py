"""Declared column tests against a brute-force evaluation of the same rules on made-up rows."""

import datetime as dt

import pytest

from civicpulse.plans.column_tests import DEFAULT_TESTS, ColumnTest, run_column_tests, schema_tests_report
from civicpulse.sources.tables import Tables

ROWS = [
    # id, kind, score, day, lang
    ("a", "x", 5, dt.date(2024, 1, 1), "en"),
    ("a", "y", 150, dt.date(2024, 1, 2), "en"),
    ("b", None, -1, None, "fr"),
    (None, "x", None, dt.date(2024, 3, 1), "ar"),
    ("c", "z", 100, dt.date(2024, 3, 5), None),
    ("c", "z", 0, dt.date(2024, 3, 5), "ar"),
    ("c", "z", 7, dt.date(2024, 3, 5), "ar"),
]
SCHEMA = "id string, kind string, score int, day date, lang string"
AS_OF = dt.date(2024, 3, 20)

TESTS = [
    ColumnTest("t", "not_null", ("kind",)),
    ColumnTest("t", "unique", ("id",)),
    ColumnTest("t", "unique", ("id", "kind"), severity="warn"),
    ColumnTest("t", "accepted_values", ("lang",), values=("en", "ar")),
    ColumnTest("t", "between", ("score",), low=0, high=100),
    ColumnTest("t", "between", ("score",), low=0, high=100, where="kind = 'z'"),
    ColumnTest("t", "expression", ("score",), expr="score < 100 OR kind = 'z'"),
    ColumnTest("t", "not_null_proportion", ("day",), at_least=0.8),
    ColumnTest("t", "not_null_proportion", ("day",), at_least=0.9, severity="warn"),
    ColumnTest("t", "recency", ("day",), max_age_days=30),
    ColumnTest("t", "recency", ("day",), max_age_days=10),
    ColumnTest("t", "column_type", ("score",), type_name="int"),
    ColumnTest("t", "column_type", ("score",), type_name="bigint"),
    ColumnTest("t", "row_count", low=1, high=5),
    ColumnTest("u", "row_count", low=0),
]


def brute(test):
    """(failing_rows, tested_rows) of one test, evaluated row by row in Python."""
    cols = ["id", "kind", "score", "day", "lang"]
    rows = [dict(zip(cols, r)) for r in ROWS] if test.table == "t" else []
    if test.where == "kind = 'z'":
        rows = [r for r in rows if r["kind"] == "z"]
    c = test.columns[0] if test.columns else None
    if test.kind == "not_null":
        return sum(r[c] is None for r in rows), len(rows)
    if test.kind == "unique":
        keys = [tuple(r[k] for k in test.columns) for r in rows if all(r[k] is not None for k in test.columns)]
        return sum(1 for k in keys if keys.count(k) > 1), len(keys)
    if test.kind == "accepted_values":
        return sum(r[c] is not None and r[c] not in test.values for r in rows), len(rows)
    if test.kind == "between":
        return sum(r[c] is not None and not (test.low <= r[c] <= test.high) for r in rows), len(rows)
    if test.kind == "expression":
        return sum(r["score"] is not None and not (r["score"] < 100 or r["kind"] == "z") for r in rows), len(rows)
    if test.kind == "not_null_proportion":
        nulls = sum(r[c] is None for r in rows)
        return (0 if (len(rows) - nulls) / len(rows) >= test.at_least else nulls), len(rows)
    if test.kind == "recency":
        newest = max(r[c] for r in rows if r[c] is not None)
        return int((AS_OF - newest).days > test.max_age_days), len(rows)
    if test.kind == "column_type":
        return int(test.type_name != "int"), 0
    if test.kind == "row_count":
        return int(not (test.low <= len(rows) <= (test.high if test.high is not None else 10**9))), len(rows)
    raise AssertionError(test.kind)


def test_matches_brute_force(spark):
    t = spark.createDataFrame(ROWS, SCHEMA)
    u = spark.createDataFrame([], SCHEMA)
    rows = run_column_tests({"t": t, "u": u}, TESTS, AS_OF).collect()
    assert len(rows) == len(TESTS)
    for test in TESTS:
        match = [r for r in rows if r.table_name == test.table and r.test_name == test.name
                 and r.severity == test.severity and (r.failing_rows, r.tested_rows) == brute(test)]
        assert match, test
        want = "pass" if brute(test)[0] == 0 else ("warn" if test.severity == "warn" else "fail")
        assert any(r.status == want for r in match), test


def test_unknown_kind_and_table(spark):
    with pytest.raises(ValueError):
        ColumnTest("t", "no_such_test", ("x",))
    t = spark.createDataFrame(ROWS, SCHEMA)
    with pytest.raises(KeyError):
        run_column_tests({"t": t}, [ColumnTest("missing", "not_null", ("id",))], AS_OF)


def test_default_suite_on_odd_tables(spark, data_dir):
    out = schema_tests_report(Tables(spark, f"{data_dir}/odd"), as_of=dt.date(2025, 7, 1)).collect()
    assert len(out) == len(DEFAULT_TESTS)
    by = {(r.table_name, r.test_name): r for r in out}
    # the cleaned layer keeps one row per event id and never a null id
    assert by[("clean_events", "unique(event_id_cnty)")].status == "pass"
    assert by[("clean_events", "not_null(event_id_cnty)")].status == "pass"
    assert by[("clean_events", "column_type(event_date)")].status == "pass"
    assert all(r.status in ("pass", "warn", "fail") for r in out)
