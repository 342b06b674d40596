"""Clusters against the plain algorithm in Python integers."""

import hashlib
import itertools
import math

import numpy as np
import pytest

from civicpulse.llm import hilbert_clusters, queries


def plain(rows, k, rounds, dims):
    kept = [(i, [math.floor(1024 * x) for x in v]) for i, v in rows if v and len(v) == dims and all(x is not None and math.isfinite(x) for x in v)]
    centroids = [v for _, v in sorted(kept, key=lambda r: (hashlib.sha256(f"3:{r[0]}".encode()).hexdigest() if r[0] is not None else "~", r[1]))[:k]]
    nearest = lambda v: min((sum((a - b) ** 2 for a, b in zip(v, c, strict=True)), n) for n, c in enumerate(centroids))
    for _ in range(rounds):
        groups = [[v for _, v in kept if nearest(v)[1] == n] for n in range(len(centroids))]
        centroids = [[sum(x) // len(g) for x in zip(*g, strict=True)] if g else c for g, c in zip(groups, centroids, strict=True)]
    return [(i, nearest(v)[1], nearest(v)[0]) for i, v in kept], centroids


def check(spark, rows, k=8, rounds=10, dims=5):
    table = spark.createDataFrame([(i, v, 1, "x") for i, v in rows], "vec_id long, embedding array<double>, cluster int, id string").repartition(3)
    assigned, centroids = hilbert_clusters.cluster_vectors(table, k, rounds, dims)
    expected, final = plain(rows, k, rounds, dims)
    assert sorted(map(tuple, assigned.collect()), key=repr) == sorted(((i, n, min(d, 2**63 - 1)) for i, n, d in expected), key=repr)
    found = centroids.orderBy("cluster").collect()
    assert [[int(x) for x in r.components] for r in found] == final
    assert [(r.n, int(r.inertia)) for r in found] == [(sum(n == c for _, n, _ in expected), sum(d for _, n, d in expected if n == c)) for c in range(len(final))]


def test_same_as_the_plain_algorithm(spark):
    # made-up vectors: groups, many copies, ties, and rows that can't be used
    rng = np.random.default_rng(2)
    rows = [(i, (rng.normal(size=5) * 0.1 + (i % 7) / 7).tolist()) for i in range(1500)]
    rows += [(2000 + i, [0.25] * 5) for i in range(700)] + [rows[3], (None, [0.5] * 5), (3, [0.5] * 5), (1, None), (2, []), (4, [1.0] * 4), (5, [None] + [1.0] * 4), (6, [math.nan] * 5), (7, [-math.inf] * 5)]
    check(spark, rows)


def test_few_vectors_and_great_numbers(spark):
    check(spark, [(i, [(-1.0) ** i * 10.0**i, 0.5, 3.0]) for i in range(12)], k=3, rounds=4, dims=3)
    check(spark, [(1, [0.1, 0.2])], dims=2)
    check(spark, [(1, [0.1, 0.2])], dims=3)


@pytest.mark.parametrize(("dims", "bits"), [(2, 3), (3, 2), (4, 2)])
def test_curve_visits_neighbours(dims, bits):
    cells = np.array(list(itertools.product(range(1 << bits), repeat=dims)))
    order = np.lexsort(hilbert_clusters.hilbert_keys(cells, bits).T[::-1])
    assert (np.abs(np.diff(cells[order], axis=0)).sum(1) == 1).all()


def test_boxes_rule_out_far_centroids():
    rng = np.random.default_rng(4)
    centroids = rng.integers(-1000, 1000, (20, 64))
    for c in range(20):
        vectors = centroids[c] + rng.integers(-60, 60, (100, 64))
        left = hilbert_clusters.candidates(vectors.min(0), vectors.max(0), centroids)
        distances = ((vectors[:, None] - centroids) ** 2).sum(2)
        assert set(distances.argmin(1)) <= set(left.tolist()) and len(left) < 20


def test_query_digests(spark, data_dir):
    rows = [(r.vec_id, r.embedding) for r in spark.read.parquet(f"{data_dir}/odd/embeddings.parquet").collect()]
    expected, final = plain(rows, 8, 10, 64)
    digest = [hashlib.sha256(",".join(map(str, c)).encode()).hexdigest() for c in final]
    spread = [sum(d for _, n, d in expected if n == c) for c in range(8)]
    got = queries.vector_clusters_query(spark, f"{data_dir}/odd").collect()
    assert sorted(map(tuple, got)) == sorted((i, n, d, spread[n], sum(spread), digest[n]) for i, n, d in expected)
