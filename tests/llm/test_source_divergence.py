"""Divergences of sources against a plain version in Python integers."""

import re
from collections import Counter

import numpy as np
import pytest

from civicpulse.llm import source_divergence


def plain(rows, min_docs, top):
    rows = [(lang or "", source or "", re.findall(r"[^\x00-\x40\x5B-\x60\x7B-\x7F]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))) for lang, source, text in rows]
    out = []
    for lang in {r[0] for r in rows}:
        docs = Counter(t for own, _, terms in rows if own == lang for t in set(terms))
        kept = [t for t, n in docs.items() if n >= min_docs]
        counts = {}
        for own, source, terms in rows:
            if own == lang:
                counts.setdefault(source, Counter()).update(terms)
        share = lambda c: {t: 1 + 10**9 * (c[t] + 1) // (sum(c[u] for u in kept) + len(kept)) for t in kept}
        p, q = {s: share(c) for s, c in counts.items()}, share(sum(counts.values(), Counter()))
        f = lambda a, b: (a - b) ** 2 // b
        for s in counts:
            pairs = [(sum(f(p[s][t], p[o][t]) for t in kept), o) for o in counts if o != s]
            terms = [(f(p[s][t], q[t]), t) for t in kept if counts[s][t] and p[s][t] > q[t]]
            for part, items, most in (("pair", pairs, None), ("term", terms, top)):
                out += [(lang, s, part, item, v, n) for n, (v, item) in enumerate(sorted(items, key=lambda x: (-x[0], x[1].encode()))[:most], 1)]
    return sorted(out)


@pytest.fixture(scope="module")
def rows():
    # made-up words for the test
    rng = np.random.default_rng(7)
    vocabulary = [f"{'éßzü'[i % 4]}{chr(97 + i % 26)}{chr(97 + i // 26)}" for i in range(200)]
    text = lambda: "".join(w.upper() + "-" if rng.random() < 0.1 else w + " 1" for w in rng.choice(vocabulary, rng.integers(1, 80), p=np.arange(1, 201) / 20100))
    made = [(["en", "fr", None][i % 3], f"s{rng.integers(5)}", text()) for i in range(200)]
    return made + [made[0], made[0], ("en", "empty", None), ("en", None, ""), ("de", "one", "only here"), ("de", "two", "\0 123"), ("en", "s1", "lång " * 5000)]


@pytest.mark.parametrize(("top", "held"), [(200, 1 << 20), (7, 50)])
def test_same_as_plain(spark, monkeypatch, rows, top, held):
    monkeypatch.setattr(source_divergence, "HELD_COUNTS", held)
    docs = spark.createDataFrame([(*r, "x", 1) for r in rows], "lang string, source string, text string, term string, value int").repartition(3)
    got = source_divergence.source_divergences(docs, 3, top)
    assert got.columns == ["lang", "source", "part", "item", "value", "rank"]
    assert sorted(map(tuple, got.collect())) == plain(rows, 3, top)


def test_empty_table(spark):
    assert source_divergence.source_divergences(spark.createDataFrame([], "lang string, source string, text string")).count() == 0


def test_long_texts_come_in_parts(monkeypatch):
    monkeypatch.setattr(source_divergence, "CHUNK_BYTES", 10)
    parts = list(source_divergence._terms(b"One, two " + b"x" * 50 + b" Three\n" * 9))
    assert len(parts) > 3 and sum(parts, []) == [b"one", b"two", b"x" * 50, *[b"three"] * 9]


def test_shares_of_great_counts():
    count, total = np.array([1, 10**12, 7 * 10**14]), 9 * 10**14
    assert source_divergence.shares(count, total).tolist() == [1 + 10**9 * int(c) // total for c in count]
