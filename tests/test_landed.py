"""Loads of landed files, with good and unreadable ones side by side."""

import json

import pytest

from civicpulse.plans import landed
from civicpulse.sources import store


def _write(folder, **files):
    folder.mkdir(parents=True, exist_ok=True)
    for name, text in files.items():
        (folder / name).write_text(text, encoding="utf-8")
    return str(folder)


def test_event_pages(spark, tmp_path, scratch):
    # made-up event records for the test; two of the pages can't be read
    record = {"event_id_cnty": "X1", "event_date": "2024-01-07", "year": 2024, "notes": "first", "fatalities": 1, "timestamp": 1000}
    first = _write(tmp_path / "first", a=json.dumps({"data": [record, record, {**record, "event_id_cnty": "X2"}]}), b='{"data": [{"event_id', c='{"error": "busy"}', d="", e='{"data": []}')
    table = f"{scratch}/events"
    got = landed.load_event_pages(spark, first, table)
    assert got.schema == landed.EVENT_RECORD
    assert [(r.event_id_cnty, r.year, r.notes, r.source) for r in got.collect()] == [("X1", 2024, "first", None)] * 2 + [("X2", 2024, "first", None)]
    report = {r.source_file[-1]: (r.problem, r.n_records) for r in store.read_current(spark, f"{table}_pages").collect()}
    assert {k: (bool(p), n) for k, (p, n) in report.items()} == {"a": (False, 3), "b": (True, 0), "c": (True, 0), "d": (True, 0), "e": (False, 0)}

    # the second delivery has a newer version, a field that the store doesn't know and a number that can't be read
    second = _write(tmp_path / "second", a=json.dumps({"data": [{**record, "notes": "second", "timestamp": 2000, "mood": "calm"}, {**record, "event_id_cnty": "X3", "fatalities": "some", "timestamp": 2000}]}))
    assert landed.load_event_pages(spark, second, table).count() == 2
    third = _write(tmp_path / "third", a=json.dumps({"data": [{**record, "event_id_cnty": "X4", "timestamp": 3000}]}))
    landed.load_event_pages(spark, third, table)
    events = store.read_current(spark, table).orderBy("event_id_cnty").collect()
    assert [(r.event_id_cnty, r.notes, r.fatalities, r.mood) for r in events] == [("X1", "second", 1, "calm"), ("X2", "first", 1, None), ("X3", "first", None, None), ("X4", "first", 1, None)]
    assert store.read_current(spark, f"{table}_pages").first().new_fields == []


def test_features_of_a_large_file(spark, tmp_path, scratch):
    """A file of over 128 MiB, more than a variant value holds, is read to its end."""
    ring = ", ".join(f"[{35 + i / 1e6:.6f}, 31.{i:06d}]" for i in range(100_000))
    with (tmp_path / "large.geojson").open("w") as f:
        f.write('{"type": "FeatureCollection", "features": [')
        for i in range(60):
            f.write(("," if i else "") + f'{{"properties": {{"shapeID": "S{i}"}}, "geometry": {{"type": "Polygon", "coordinates": [[{ring}]]}}}}')
        f.write("]}")
    assert (tmp_path / "large.geojson").stat().st_size > 1 << 27
    table = landed.load_boundary_features(spark, str(tmp_path / "large.geojson"), f"{scratch}/large")
    assert {tuple(r) for r in table.selectExpr("shape_id", "regexp_count(geometry_json, ' *\\\\[[0-9]')").collect()} == {(f"S{i}", 100_000) for i in range(60)}


def test_indicator_responses(spark, tmp_path, scratch):
    # made-up answers for the test
    record = {"date": "2020", "countryiso3code": "VLD", "country": {"id": "VL", "value": "Valdoria"}, "indicator": {"id": "PRC.CPI.INF", "value": "Inflation"}, "value": 3}
    bare = {"date": "2021", "countryiso3code": "VLD", "country": None, "value": None}
    path = _write(tmp_path / "answers", a=json.dumps([{"page": 1}, [record, record, bare]]), b=json.dumps([{"page": 1}, [{**record, "value": 0.125}]]))
    rows = sorted(map(tuple, landed.load_indicator_responses(spark, path, f"{scratch}/good").collect()), key=repr)
    known = ("2020", "VLD", "Valdoria", "PRC.CPI.INF", "Inflation")
    assert rows == [(*known, 0.125), (*known, 3.0), (*known, 3.0), ("2021", "VLD", None, None, None, None)]
    assert store.read_current(spark, f"{scratch}/good/worldbank_wide").where("inflation_cpi = 3").count() == 1
    for name, text in {"one": '[{"page": 1}]', "null": '[{"page": 1}, null]', "empty": '[{"page": 1}, []]', "cut": '[{"page": 1}, [{'}.items():
        _write(tmp_path / "answers", c=text)
        with pytest.raises(landed.UnreadableFileError, match="answers/c: "):
            landed.load_indicator_responses(spark, path, f"{scratch}/{name}")
        assert store.read_current(spark, f"{scratch}/{name}/indicator_records") is None


def test_media_export(spark, tmp_path, scratch):
    # made-up exports for the test
    path = _write(tmp_path / "media", a="article_date,topic,article_count,avg_tone\n2020-01-01 00:00:00,jobs,5,-1.5\n,tax,many,none\n", b='topic,avg_tone,article_date,article_count\n"a\nb",2,2020-01-02,\n')
    expected = sorted([("2020-01-01 00:00:00", "jobs", 5, -1.5), (None, "tax", None, None), ("2020-01-02", "a\nb", None, 2.0)], key=repr)
    for _ in range(2):
        assert sorted(map(tuple, landed.load_media_export(spark, path, f"{scratch}/media").collect()), key=repr) == expected
    report = store.read_current(spark, f"{scratch}/media_files").collect()
    assert sorted((r.source_file[-1], r.n_rows, r.unreadable_counts, r.unreadable_tones) for r in report) == [("a", 2, 1, 1), ("b", 1, 0, 0)]
