"""The Jaccard join against a comparison of all pairs."""

import re

import numpy as np
import pytest

from civicpulse.llm import components, jaccard_join


def shingles(text):
    words = re.findall(r"[^\x20\x09-\x0D]+", re.sub("[A-Z]+", lambda m: m[0].lower(), text or ""))
    return {tuple(words[i : i + 5]) for i in range(max(1, len(words) - 4))} if words else set()


def all_pairs(rows):
    sets = [shingles(t) for _, t in rows]
    group = list(range(len(rows)))
    for a in range(len(rows)):
        for b in range(a):
            if sets[a] and sets[b] and 100 * len(sets[a] & sets[b]) >= 80 * len(sets[a] | sets[b]):
                old, new = group[a], group[b]
                group = [new if g == old else g for g in group]
    least = lambda a: min((k for (k, _), g, s in zip(rows, group, sets, strict=True) if g == group[a] and k is not None and s), default=None)
    return sorted(((k, len(sets[a]), least(a) if sets[a] else k) for a, (k, _) in enumerate(rows)), key=repr)


def made_up_rows():
    """Families of edited copies, exact copies, a shared passage, and odd texts; all made up for the test."""
    rng = np.random.default_rng(5)
    word = lambda n: [f"w{i}" for i in rng.integers(0, 500, n)]
    passage, texts = word(30), []
    for _ in range(8):
        base = word(int(rng.integers(20, 150)))
        for _ in range(6):
            copy = list(base)
            for i in rng.integers(0, len(copy), rng.integers(0, 4)):
                copy[i] = "edited"
            texts.append(" ".join(copy))
        texts.append(" ".join(base + passage))
    texts += [texts[0], texts[0].upper(), "", None, "  \n", "two words", "Two  Words", "x " * 3000]
    return [*enumerate(texts, 10), (None, texts[3]), (10, texts[0])]


def test_same_as_all_pairs(spark):
    rows = made_up_rows()
    docs = spark.createDataFrame([(k, t, "x", 1) for k, t in rows], "doc_id long, text string, component string, n int")
    got = jaccard_join.near_duplicates(docs)
    assert got.columns == ["doc_id", "n_shingles", "component_id"]
    assert sorted(map(tuple, got.collect()), key=repr) == all_pairs(rows)


def test_empty_table(spark):
    assert jaccard_join.near_duplicates(spark.createDataFrame([], "doc_id long, text string")).count() == 0


@pytest.mark.parametrize("percent", [50, 80])
def test_tree_finds_every_similar_pair(percent):
    rng = np.random.default_rng(percent)
    sets = []
    for _ in range(60):
        base = rng.integers(0, 2**63, 80).astype(np.uint64)
        sets += [np.unique(np.where(rng.random(80) < 0.1, rng.integers(0, 2**63, 80).astype(np.uint64), base)) for _ in range(3)]
    signatures = np.stack([jaccard_join._signature(x) for x in sets])
    found = {tuple(sorted(p)) for p in jaccard_join.similar_pairs(np.array([len(x) for x in sets]), np.arange(len(sets)), signatures, percent).tolist()}
    similar = {(a, b) for b in range(len(sets)) for a in range(b) if 100 * len(np.intersect1d(sets[a], sets[b])) >= percent * len(np.union1d(sets[a], sets[b]))}
    assert similar and similar <= found


@pytest.mark.parametrize("share", [0, 0.5, 1])
def test_sketches_never_hide_a_shared_hash(share):
    rng = np.random.default_rng(9)
    for n, m in [(600, 700), (1000, 1100), (5000, 4100), (513, 512)]:
        x = np.unique(rng.integers(0, 2**64, n, np.uint64))
        y = np.unique(np.append(x[: int(share * min(n, m))], rng.integers(0, 2**64, m - int(share * min(n, m)), np.uint64)))
        most = jaccard_join._most_shared(len(x), *jaccard_join._sketch(x), len(y), *jaccard_join._sketch(y))
        assert len(np.intersect1d(x, y)) <= most <= min(len(x), len(y))
        assert share or m == 512 or most * 180 < 80 * (len(x) + len(y))


def test_components_of_a_long_path(spark):
    edges = spark.createDataFrame([(i, i + 1) for i in range(40)] + [(100, 200)], "a long, b long")
    assert {tuple(r) for r in components.components(edges).collect()} == {(i, 0) for i in range(41)} | {(100, 100), (200, 100)}
