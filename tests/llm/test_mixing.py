"""The mix against its targets, and its texts against the documents that they come from."""

import re
from collections import Counter, defaultdict

import numpy as np
import pytest

from civicpulse.llm import mixing, queries


def plain_targets(sizes, weights, most):
    left, open_, out = sum(sizes.values()), dict(weights), {}
    while open_:
        shares = {s: w * left / sum(open_.values()) for s, w in open_.items()}
        full = [s for s in open_ if shares[s] >= most * sizes[s]]
        if not full:
            return out | shares
        for s in full:
            out[s] = most * sizes[s]
            left -= out[s]
            del open_[s]
    return out


@pytest.mark.parametrize("sizes", [[100, 5, 40, 1000, 0, 7], [3, 3, 3], [0, 0], [10**12, 10, 10**6]])
def test_targets(spark, sizes):
    named = {f"s{i}" if i else None: n for i, n in enumerate(sizes)}
    weights = {s: (5, 2, 1)[i % 3] for i, s in enumerate(named)}
    got = mixing.source_targets(spark.createDataFrame(list(named.items()), "source string, source_size long"), spark.createDataFrame(list(weights.items()), "source string, weight int"))
    assert {r.source: r.target for r in got.collect()} == pytest.approx(plain_targets(named, weights, 3))


def test_source_without_weight_is_left_out(spark):
    got = mixing.source_targets(spark.createDataFrame([("a", 10), ("b", 10), ("c", 9)], "source string, source_size long"), spark.createDataFrame([("a", 1), ("b", 0)], "source string, weight int"))
    assert {r.source: r.target for r in got.collect()} == {"a": 29, "b": 0, "c": 0}


def test_permutations():
    for size in [1, 2, 3, 10, 1000, 4097]:
        orders = [mixing.permuted(np.arange(size), np.full(size, size), np.full(size, key)) for key in (1, 2)]
        assert all(sorted(o) == list(range(size)) for o in orders)
    assert 0 < (orders[0] == orders[1]).sum() < 20 or (orders[0] != orders[1]).all()


def made_up_docs():
    rng = np.random.default_rng(1)
    words = lambda n: " \n".join(f"w{i}" for i in rng.integers(0, 999, n))
    rows = [(i, words(int(rng.integers(0, 60))), ["big", "small", "tiny", None][min(3, int(rng.exponential()))]) for i in range(300)]
    return [*rows, rows[0], rows[0], (None, words(30), "big"), (7, None, "small"), (8, "", None), (9, words(5000), "big"), (10, None, "empty")]


def test_mix(spark):
    rows = made_up_docs()
    docs = spark.createDataFrame([(*r, 1, "x") for r in rows], "doc_id long, text string, source string, size int, block string")
    weights = spark.createDataFrame([("big", 1), ("small", 4), ("tiny", 2), (None, 1), ("empty", 9)], "source string, weight int")
    counts = mixing.mixed_words(docs, weights, block_words=16, shard_slots=50).collect()
    words = lambda text: re.findall(r"[^\x20\x09-\x0D]+", text or "")
    assert sorted(((r.doc_id, r.source, r["size"]) for r in counts), key=repr) == sorted(((i, s, len(words(t))) for i, t, s in rows), key=repr)
    by_source = defaultdict(int)
    for r in counts:
        by_source[r.source, r.target] += r.taken
        assert r.taken <= 3 * r["size"]
        assert r.target > 2 * r.source_size or r.taken <= 2 * r["size"]
    assert all(abs(taken - target) <= 0.5 for (_, target), taken in by_source.items())

    mixed = mixing.mix(docs.repartition(5), weights, block_words=16, shard_slots=50).collect()
    taken = Counter()
    texts = {(i, s): words(t) for i, t, s in rows}
    slots = Counter()
    for r in mixed:
        assert r.text.split(" ") == texts[r.doc_id, r.source][r["first"] : r["first"] + r.n_words]
        taken[r.doc_id, r.source] += r.n_words
        slots[r.shard, r.order] += r.n_words
    expected = Counter()
    for r in counts:
        expected[r.doc_id, r.source] += r.taken
    assert +expected == taken
    assert max(slots.values()) == 16 and len({s for s, _ in slots}) > 3


def test_empty_table(spark):
    none, weights = spark.createDataFrame([], "doc_id long, text string, source string"), spark.createDataFrame([], "source string, weight int")
    assert mixing.mix(none, weights).count() == mixing.mixed_words(none, weights).count() == 0


@pytest.mark.parametrize("folder", ["odd", "sf0.001"])
def test_query_has_one_row_per_document(spark, data_dir, folder):
    docs = spark.read.parquet(f"{data_dir}/{folder}/documents.parquet")
    assert queries.source_mix_query(spark, f"{data_dir}/{folder}").count() == docs.count()
