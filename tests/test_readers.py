"""Readers of landed files, each checked as an exact round trip of small made-up payloads."""

import datetime as dt
import json

from pyspark.sql import types as T

from civicpulse.sources import readers


def _write(folder, name, text):
    folder.mkdir(parents=True, exist_ok=True)
    (folder / name).write_text(text, encoding="utf-8")


def test_lists_report_every_bad_document(spark, tmp_path):
    # made-up documents for the test, most of them deliberately broken
    good = {"good": '{"n": 2, "data": [{"a": "x\\n\\"y"}, {"a": null, "b": {"c": [1]}}]}', "marked": '﻿ {"data": [{"a": 1}]}\n', "none": '{"data": []}'}
    bad = {"cut": '{"data": [{"a": 1}, {"a"', "two": '{"data": [{"a": 1}]}{"data": [{"a": 2}]}', "listed": '{"data": [{"a": 1}]},{"data": []}', "more": '{"data": []} x', "blank": "", "comma": '{"data": [{"a": 1},]}', "no list": '{"data": {"a": 1}}', "missing": '{"rows": []}', "null": '{"data": null}', "array": "[]", "number": '{"data": [{"a": 1}, 2]}', "hole": '{"data": [null]}'}
    for name, text in (good | bad).items():
        _write(tmp_path / "docs", f"{name.replace(' ', '-')}.json", text)
    rows = {r.source_file.split("/")[-1][:-5].replace("-", " "): r for r in readers.read_lists(spark, str(tmp_path / "docs"), "data").collect()}
    assert set(rows) == set(good | bad)
    assert {n for n, r in rows.items() if r.problem} == set(bad) and all(rows[n].entries is None for n in bad)
    assert [[json.loads(e) for e in rows[n].entries] for n in good] == [json.loads(t.lstrip("﻿"))["data"] for t in good.values()]


def test_typed_records(spark, tmp_path):
    # made-up records for the test: a missing field, an unknown one, and a number that can't be read
    _write(tmp_path / "docs", "a.json", json.dumps({"data": [{"id": "X1", "n": 2, "text": "محتجون \n أمام"}, {"id": "", "n": "7"}, {"id": "X3", "n": "many", "extra": 1.5}]}))
    _write(tmp_path / "docs", "b.json", "{")
    rows = readers.typed_records(readers.read_lists(spark, str(tmp_path / "docs"), "data"), T.StructType.fromDDL("id string, n bigint, text string")).collect()
    assert [tuple(r.record) for r in rows if r.record] == [("X1", 2, "محتجون \n أمام"), ("", 7, None), ("X3", None, None)]
    assert [(r.other, r.n_unreadable) for r in rows if r.record] == [({}, 0), ({}, 0), ({"extra": "1.5"}, 1)]
    assert [bool(r.problem) for r in rows if not r.record] == [True]


def test_volume_timeline(spark):
    # made-up media timelines for the test; one point has an unparsable date
    p1 = {"timeline": [{"series": "Volume Intensity", "data": [
        {"date": "20240107T000000Z", "value": 0.5}, {"date": "20240108T000000Z", "value": 0.25},
        {"date": "bad", "value": 9.0}]}]}
    df = spark.createDataFrame([("fuel prices", json.dumps(p1)), ("jobs", "not json"), ("tax", None)],
                               "search_term string, payload string")
    got = sorted(tuple(r) for r in readers.flatten_volume_timeline(df, keep=["search_term"]).collect())
    assert got == [("fuel prices", "Volume Intensity", dt.date(2024, 1, 7), 0.5),
                   ("fuel prices", "Volume Intensity", dt.date(2024, 1, 8), 0.25)]


def test_csv_columns_follow_each_header(spark, tmp_path):
    # made-up exports for the test: other column orders, an unknown and a missing column, line breaks in fields
    _write(tmp_path / "csv", "a.csv", 'day,topic,n\n2020-01-01," a, ""b""\r\nc ",1\n,"",x\n,,\n')
    _write(tmp_path / "csv", "b.csv", "﻿n,more,topic , day\r\n5,?,jobs,2020-01-02\r\n")
    _write(tmp_path / "csv", "c.csv", "topic\ntax\n")
    _write(tmp_path / "csv", "d.csv", "topic,day\n")
    rows = readers.read_csv(spark, str(tmp_path / "csv"), ["day", "topic", "n"]).collect()
    assert sorted(((r.source_file[-5:], r.day, r.topic, r.n) for r in rows), key=repr) == sorted([
        ("a.csv", "2020-01-01", ' a, "b"\r\nc ', "1"), ("a.csv", None, None, "x"), ("a.csv", None, None, None),
        ("b.csv", "2020-01-02", "jobs", "5"), ("c.csv", None, "tax", None)], key=repr)
