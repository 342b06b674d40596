"""Top/bottom and numeric summaries against plain Python on small made-up rows."""

import math
import statistics

from civicpulse.operators.aggregates import numeric_summary, top_bottom

ROWS = [("a", 3, 1.5), ("b", None, 2.5), ("c", 7, None), ("d", 3, -1.0), ("e", 10, 4.0), ("f", 1, 4.0),
        ("g", 7, 0.0)]
SCHEMA = "k string, n int, x double"


def test_top_bottom(spark):
    df = spark.createDataFrame(ROWS, SCHEMA)
    got = [(r.side, r.rank, r.k) for r in top_bottom(df, "n", 3, ["k"]).collect()]
    rows = [r for r in ROWS if r[1] is not None]
    top = sorted(rows, key=lambda r: (-r[1], r[0]))[:3]
    bottom = sorted(rows, key=lambda r: (r[1], r[0]))[:3]
    exp = [("top", i + 1, r[0]) for i, r in enumerate(top)] + [("bottom", i + 1, r[0]) for i, r in enumerate(bottom)]
    assert sorted(got) == sorted(exp)
    # fewer rows than 2n: every row appears on both sides
    small = top_bottom(df.where("k IN ('a', 'e')"), "n", 5, ["k"]).collect()
    assert sorted((r.side, r.k) for r in small) == [("bottom", "a"), ("bottom", "e"), ("top", "a"), ("top", "e")]


def test_numeric_summary(spark):
    df = spark.createDataFrame(ROWS, SCHEMA)
    out = {r.column_name: r for r in numeric_summary(df, ["n", "x"]).collect()}
    for col, idx in (("n", 1), ("x", 2)):
        vals = sorted(float(r[idx]) for r in ROWS if r[idx] is not None)
        r = out[col]
        assert r["count"] == len(vals) and r["min"] == vals[0] and r["max"] == vals[-1]
        assert math.isclose(r["mean"], statistics.mean(vals)) and math.isclose(r["stddev"], statistics.stdev(vals))
        # exact on so few values: the smallest value with at least q of the values at or below it
        for name, q in (("p25", 0.25), ("p50", 0.5), ("p75", 0.75)):
            assert r[name] == vals[max(0, math.ceil(q * len(vals)) - 1)]
    empty = numeric_summary(df.where("false"), ["n"]).first()
    assert empty["count"] == 0 and empty["mean"] is None and empty["p50"] is None
