"""Clusters vectors around centroids, over blocks in the order of a space-filling curve.

Vectors are sorted along a Hilbert curve and stored in blocks, each with the box of least and
greatest components that holds its vectors.  In every round the distances from a box rule out the
centroids that can't be nearest to any vector inside it; the vectors are compared with the others only.

Components become integers, and all sums and distances are exact, so the result depends neither on
the order of rows nor on how they are dealt to tasks.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from decimal import Decimal

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from civicpulse.llm.common import row_numbers, stored

BLOCK_VECTORS = 512
CURVE_BITS = 4
TOTALS = "cluster int, part int, total decimal(38,0)"
LONGEST = (1 << 63) - 1


def hilbert_keys(cells: np.ndarray, bits: int) -> np.ndarray:
    """Position on the Hilbert curve of each row of ``cells``, integers below 2 ** ``bits``, as packed bytes.

    Follows the published transposed form of the curve: undo the turns from the highest bit down, then
    write the Gray code bit by bit over all dimensions.
    """
    x = cells.astype(np.int64)
    for bit in range(bits - 1, 0, -1):
        low = (1 << bit) - 1
        for i in range(x.shape[1]):
            high = (x[:, i] >> bit) & 1 == 1
            swap = np.where(high, 0, (x[:, 0] ^ x[:, i]) & low)
            x[:, 0] ^= np.where(high, low, swap)
            x[:, i] ^= swap
    x = np.bitwise_xor.accumulate(x, axis=1)
    turn = np.zeros(len(x), np.int64)
    for bit in range(bits - 1, 0, -1):
        turn ^= np.where((x[:, -1] >> bit) & 1 == 1, (1 << bit) - 1, 0)
    x ^= turn[:, None]
    return np.packbits(np.concatenate([(x >> bit) & 1 for bit in range(bits - 1, -1, -1)], axis=1).astype(np.uint8), axis=1)


def _exact(*arrays: np.ndarray) -> list[np.ndarray]:
    """The same integers as floats where a block's sums of distances stay exact, else as Python integers."""
    most = max((float(np.abs(a).max()) for a in arrays if a.size), default=0)
    if 8 * most * most * BLOCK_VECTORS * arrays[0].shape[-1] < 1 << 53:
        return [a.astype(float) for a in arrays]
    return [np.frompyfunc(int, 1, 1)(a) if a.size else a.astype(object) for a in arrays]


def candidates(low: np.ndarray, high: np.ndarray, centroids: np.ndarray) -> np.ndarray:
    """The centroids that may be nearest to some vector between ``low`` and ``high``, in ascending order.

    A centroid is ruled out if every point of the box is closer to the one nearest to its middle: the
    difference of both squared distances is linear, so its greatest value lies in a corner.
    """
    low, high, c = _exact(low, high, centroids)
    norms = (c * c).sum(1)
    best = int(np.argmin([((2 * x - low - high) ** 2).sum() for x in c]))
    ahead = c - c[best]
    return np.flatnonzero(norms[best] - norms + 2 * np.maximum(low * ahead, high * ahead).sum(1) >= 0)


def nearest(vectors: np.ndarray, centroids: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Number of the nearest centroid, the smaller one in a tie, and the squared distance to it."""
    chosen = candidates(vectors.min(0), vectors.max(0), centroids)
    x, c = _exact(vectors, centroids[chosen])
    distances = (x * x).sum(1)[:, None] - 2 * (x @ c.T) + (c * c).sum(1)
    least = np.argmin(distances, axis=1)
    return chosen[least], distances[np.arange(len(x)), least]


def _blocks(vectors: DataFrame, scale: int, lines: np.ndarray) -> DataFrame:
    """Store the vectors as integers in blocks along the curve; ``lines`` are the limits of its cells."""
    keyed, id_type = "curve binary, row long, id {0}, vector array<double>", vectors.schema["id"].dataType.simpleString()

    def place(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        number = row_numbers()
        for batch in batches:
            ids, lists = batch.columns
            if len(batch):
                whole = np.floor(scale * lists.flatten().to_numpy())
                cells = np.searchsorted(lines, whole.reshape(len(batch), -1))
                keys = [k.tobytes() for k in hilbert_keys(cells, CURVE_BITS)]
                yield pa.RecordBatch.from_arrays([pa.array(keys, pa.binary()), pa.array([next(number) for _ in keys]), ids, pa.ListArray.from_arrays(lists.offsets, whole)], names=["curve", "row", "id", "vector"])

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for at in range(0, len(batch), BLOCK_VECTORS):
                ids, lists = batch.column("id").slice(at, BLOCK_VECTORS), batch.column("vector").slice(at, BLOCK_VECTORS)
                values = lists.flatten().to_numpy()
                width = next(w for w in ("<i2", "<i4", "<f8") if w == "<f8" or np.abs(values).max() <= np.iinfo(w).max)
                yield pa.RecordBatch.from_arrays([pa.ListArray.from_arrays(pa.array([0, len(ids)], pa.int32()), ids), pa.array([width]), pa.array([values.astype(width).tobytes()])], names=["ids", "width", "vectors"])

    # the row's number keeps a large group of equal vectors from falling into one range
    ordered = vectors.mapInArrow(place, keyed.format(id_type)).repartitionByRange("curve", "row").sortWithinPartitions("curve", "row")
    return stored(ordered.mapInArrow(cut, f"ids array<{id_type}>, width string, vectors binary"), "vector-blocks")


def cluster_vectors(vectors: DataFrame, k: int = 8, rounds: int = 10, dims: int = 64, scale: int = 1024, seed: int = 3, key: str = "vec_id", vector: str = "embedding") -> tuple[DataFrame, DataFrame]:
    """Group ``vectors`` around ``k`` centroids; returns the assigned vectors and the centroids.

    Kept are the rows whose vector has exactly ``dims`` components, none of them null, infinite or not
    a number.  Each component x counts as floor(``scale`` * x).  The first centroids are the kept
    vectors with the smallest SHA-256 of "seed:key"; fewer than ``k`` vectors give fewer centroids.
    A round assigns every vector to the nearest centroid (ties: the smaller number) and moves every
    centroid to the floor of its vectors' mean; one without vectors stays.

    Vectors: (key, cluster, distance), the squared distance, at most the greatest long.  Repeated rows
    are vectors of their own.  Centroids: (cluster, components, n, inertia), one row each.  An empty
    table gives two empty ones.
    """
    spark = vectors.sparkSession
    finite = F.forall(vector, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    kept = vectors.where((F.size(vector) == dims) & finite).select(F.col(key).alias("id"), F.col(vector).cast("array<double>").alias("vector"))
    order = F.sha2(F.concat(F.lit(f"{seed}:"), F.col("id").cast("string")).cast("binary"), 256)
    first = kept.orderBy(order.asc_nulls_last(), "vector").limit(k).collect()
    centroids = np.array([[math.floor(scale * x) for x in r.vector] for r in first], object).reshape(len(first), dims)
    id_type = kept.schema["id"].dataType.simpleString()
    assigned_schema = f"{key} {id_type}, cluster int, distance long"
    centroid_schema = "cluster int, components array<decimal(38,0)>, n long, inertia decimal(38,0)"
    if not len(centroids):
        return spark.createDataFrame([], assigned_schema), spark.createDataFrame([], centroid_schema)
    lines = np.quantile(centroids.astype(float), np.linspace(0, 1, (1 << CURVE_BITS) + 1)[1:-1])
    blocks = _blocks(kept, scale, lines)

    def read(batch: pa.RecordBatch) -> Iterator[tuple[pa.Array, np.ndarray]]:
        for ids, width, data in zip(batch.column("ids"), batch.column("width").to_pylist(), batch.column("vectors"), strict=True):
            yield ids.values, np.frombuffer(data.as_buffer(), width).reshape(-1, dims)

    def totals(centroids: np.ndarray) -> np.ndarray:
        """For each centroid the sums of its vectors' components, their number and their distances."""

        def add(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            sums = np.zeros((len(centroids), dims + 2), object)
            for batch in batches:
                for _, x in read(batch):
                    cluster, distance = nearest(x, centroids)
                    x = _exact(x)[0]
                    for c in np.unique(cluster):
                        own = cluster == c
                        sums[c] += [int(v) for v in (*x[own].sum(0), own.sum(), distance[own].sum())]
            cluster, part = np.nonzero(sums)
            values = [Decimal(v) for v in sums[cluster, part]]
            yield pa.RecordBatch.from_arrays([pa.array(cluster, pa.int32()), pa.array(part, pa.int32()), pa.array(values, pa.decimal128(38, 0))], names=["cluster", "part", "total"])

        found = np.zeros((len(centroids), dims + 2), object)
        for r in blocks.select("ids", "width", "vectors").mapInArrow(add, TOTALS).groupBy("cluster", "part").agg(F.sum("total").alias("total")).collect():
            found[r.cluster, r.part] = int(r.total)
        return found

    for _ in range(rounds):
        sums = totals(centroids)
        centroids = np.array([s[:dims] // s[dims] if s[dims] else c for s, c in zip(sums, centroids, strict=True)], object)
    sums = totals(centroids)

    def assign(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for ids, x in read(batch):
                cluster, distance = nearest(x, centroids)
                yield pa.RecordBatch.from_arrays([ids, pa.array(cluster, pa.int32()), pa.array([min(int(d), LONGEST) for d in distance], pa.int64())], names=[key, "cluster", "distance"])

    rows = [(i, [Decimal(int(v)) for v in c], int(s[dims]), Decimal(int(s[dims + 1]))) for i, (c, s) in enumerate(zip(centroids, sums, strict=True))]
    return blocks.mapInArrow(assign, assigned_schema), spark.createDataFrame(rows, centroid_schema)
