"""Near-duplicate documents: an exact Jaccard join over word shingles with signature trees.

Documents link when their shingle sets have a Jaccard similarity of at least ``percent`` / 100.
Equal sets count as one from the start.  Links between different sets are found in these steps:

1. Linked sets share one of their first shingles in any common order.  Shingles are ordered from
   rare to common by a table of counts of fixed size, so that passages found in many documents
   come last.  The sets that share such a shingle form a group (``candidate_groups``).
2. Every set of a group is compared with the most typical one.  This joins families of copies.
3. In groups that still hold several components, a signature tree looks for further pairs: leaves
   are token bitmaps, inner nodes hold the OR of their children's bitmaps and the range of their
   set sizes, and two nodes are followed only if their sets could overlap enough and aren't in one
   component already (``similar_pairs``).
4. Pairs that come through are compared shingle by shingle.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from civicpulse.llm.common import small_batches, stored
from civicpulse.llm.components import components
from civicpulse.llm.word_hashes import BASE, mix, shingle_sets

SHINGLE_WORDS = 5
PERCENT = 80
COUNTERS = 1 << 20
COUNTER_ROWS = 64
SIGNATURE_WORDS = 32
FANOUT = 16
GROUP_LIMIT = 4096
BUCKET_TOKENS = 1 << 21
FLUSH_TOKENS = 1 << 20
FIRST = np.uint64(3 << 60)  # three sixteenths of all hashes lie below
SKETCH_FROM = 512
QUARTER = np.uint64(1 << 62)
ENTRY = np.dtype([("token", "<u8"), ("set", "<i8"), ("n", "<i4")])


def _set_id(tokens: np.ndarray) -> int:
    """A 64-bit digest of a whole set; a billion different sets hold two alike with a chance of 3 %."""
    return int(mix(np.array([mix(tokens + np.uint64(1)).sum() + np.uint64(len(tokens))], np.uint64)).view(np.int64)[0])


def _signature(tokens: np.ndarray) -> np.ndarray:
    bits = np.zeros(SIGNATURE_WORDS * 64, np.uint8)
    bits[tokens >> np.uint64(64 - (SIGNATURE_WORDS * 64).bit_length() + 1)] = 1
    return np.packbits(bits).view(np.uint64)


def _sketch(tokens: np.ndarray) -> tuple[int, bytes]:
    """For a set that fills its signature: how many hashes lie in the lowest quarter, and a bitmap of these that grows with the set."""
    if len(tokens) <= SKETCH_FROM:
        return 0, b""
    low = tokens[: np.searchsorted(tokens, QUARTER)]
    bits = np.zeros(1 << len(tokens).bit_length(), np.uint8)
    bits[low & np.uint64(len(bits) - 1)] = 1
    return len(low), np.packbits(bits).tobytes()


def _most_shared(n: int, low_n: int, x: bytes, m: int, low_m: int, y: bytes) -> int:
    """A bound on the hashes that two sets share, from their sketches."""
    if not x or not y:
        return min(n, m)
    size = min(len(x), len(y))
    x, y = (np.bitwise_or.reduce(np.frombuffer(b, np.uint8).reshape(-1, size), axis=0) for b in (x, y))
    count = lambda bits: int(np.bitwise_count(bits).sum(dtype=np.int64))
    return count(x & y) + min(low_n - count(x), low_m - count(y)) + min(n - low_n, m - low_m)


def describe_sets(docs: DataFrame, text: str, key: str, size: int) -> DataFrame:
    """Store ``key``, ``set``, ``n``, ``signature``, ``low`` and ``sketch`` of each document, and in further rows the counts of all shingles by cell."""
    schema = T.StructType([T.StructField("key", docs.schema[key].dataType), T.StructField("set", T.LongType()), T.StructField("n", T.IntegerType()), T.StructField("signature", T.BinaryType()), T.StructField("low", T.IntegerType()), T.StructField("sketch", T.BinaryType()), T.StructField("cells", T.IntegerType()), T.StructField("counts", T.BinaryType())])

    def describe(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts = np.zeros(COUNTERS, np.int64)
        for batch in small_batches(batches):
            ids, sizes, signatures, sketches, held, total = [], [], [], [], [], 0
            for x in shingle_sets(batch.column(1), size):
                ids.append(_set_id(x))
                signatures.append(_signature(x).tobytes())
                sketches.append(_sketch(x))
                sizes.append(len(x))
                held.append((x >> np.uint64(44)).astype(np.int32))
                total += len(x)
                if total > FLUSH_TOKENS:
                    counts += np.bincount(np.concatenate(held), minlength=COUNTERS)
                    held, total = [], 0
            if held:
                counts += np.bincount(np.concatenate(held), minlength=COUNTERS)
            n = len(ids)
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(ids, pa.int64()), pa.array(sizes, pa.int32()), pa.array(signatures, pa.binary()), pa.array([k for k, _ in sketches], pa.int32()), pa.array([b for _, b in sketches], pa.binary()), pa.nulls(n, pa.int32()), pa.nulls(n, pa.binary())], names=schema.names)
        if counts.any():
            parts = [x.astype("<i4").tobytes() for x in np.split(counts, COUNTER_ROWS)]
            empty = [pa.nulls(COUNTER_ROWS, t) for t in (pa.null(), pa.int64(), pa.int32(), pa.binary(), pa.int32(), pa.binary())]
            empty[0] = empty[0].cast(batch.column(0).type)
            yield pa.RecordBatch.from_arrays([*empty, pa.array(range(COUNTER_ROWS), pa.int32()), pa.array(parts, pa.binary())], names=schema.names)

    return stored(docs.select(F.col(key).alias("key"), F.col(text).alias("text")).mapInArrow(describe, schema), "shingle-sets")


def commonness(described: DataFrame) -> np.ndarray:
    """How common each cell's shingles are, in powers of two over the average; always ``COUNTERS`` bytes."""

    def add(rows: pa.Table) -> pa.Table:
        total = sum(np.frombuffer(x, "<i4").astype(np.int64) for x in rows["counts"].to_pylist())
        return pa.table({"cells": rows["cells"].slice(0, 1), "counts": pa.array([total.tobytes()], pa.binary())})

    rows = described.where("cells is not null").select("cells", "counts").groupBy("cells").applyInArrow(add, "cells int, counts binary").collect()
    if not rows:
        return np.zeros(COUNTERS, np.uint64)
    counts = np.concatenate([np.frombuffer(r["counts"], np.int64) for r in sorted(rows, key=lambda r: r["cells"])])
    return np.log2(np.maximum(1, counts / (2 * max(1.0, counts.mean())))).astype(np.uint64)


def candidate_groups(docs: DataFrame, levels: np.ndarray, buckets: int, text: str, size: int, percent: int) -> DataFrame:
    """``grp``, ``set`` and ``n`` of all different groups of sets that share one of their rarest shingles.

    A group holds sets of sizes that could be similar.  Copies of a set met in one task are sent on once.
    """
    shared = docs.sparkSession.sparkContext.broadcast(levels)

    def prefixes(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        seen, held, total = set(), [], 0

        def flush() -> pa.RecordBatch:
            every = np.concatenate(held)
            bucket = (mix(every["token"]) % np.uint64(buckets)).astype(np.int32)
            order = np.argsort(bucket, kind="stable")
            own, start = np.unique(bucket[order], return_index=True)
            return pa.record_batch([pa.array(own), pa.array([x.tobytes() for x in np.split(every[order], start[1:])], pa.binary())], names=["bucket", "entries"])

        for batch in batches:
            for x in shingle_sets(batch.column(0), size):
                if not len(x) or (me := _set_id(x)) in seen:
                    continue
                seen.add(me)
                k = len(x) - -(-len(x) * percent // 100) + 1
                level = shared.value[x >> np.uint64(44)]
                first = x[level == 0][:k]
                if len(first) < k:
                    first = x[np.argsort(level, kind="stable")[:k]]
                entry = np.empty(k, ENTRY)
                entry["token"], entry["set"], entry["n"] = first, me, len(x)
                held.append(entry)
                total += k
                if total > FLUSH_TOKENS:
                    yield flush()
                    held, total = [], 0
        if held:
            yield flush()

    def group(rows: pa.Table) -> pa.Table:
        every = np.concatenate([np.frombuffer(x, ENTRY) for x in rows["entries"].to_pylist()])
        every = every[np.argsort(every["token"], kind="stable")]
        same = every["token"][1:] == every["token"][:-1]
        every = every[np.append(same, False) | np.append(False, same)]
        every = every[np.lexsort((every["set"], every["n"], every["token"]))]
        if len(every):
            same = every["token"][1:] == every["token"][:-1]
            every = every[np.append(True, ~same | (every["set"][1:] != every["set"][:-1]))]
        starts = np.append(True, (every["token"][1:] != every["token"][:-1]) | (every["n"][1:].astype(np.int64) * percent > every["n"][:-1].astype(np.int64) * 100))[: len(every)]
        at = np.flatnonzero(starts)
        sizes = np.diff(np.append(at, len(every)))
        sets = np.ascontiguousarray(every["set"]).view(np.uint64)
        ids = mix(np.add.reduceat(mix(sets), at)) if len(at) else sets
        _, one = np.unique(ids, return_index=True)
        keep = np.zeros(len(at), bool)
        keep[one] = True
        rows_kept = np.repeat(keep & (sizes > 1), sizes)
        return pa.table({"grp": pa.array(np.repeat(ids, sizes)[rows_kept].view(np.int64)), "set": pa.array(every["set"][rows_kept]), "n": pa.array(every["n"][rows_kept])})

    found = docs.select(F.col(text).alias("text")).mapInArrow(prefixes, "bucket int, entries binary").groupBy("bucket").applyInArrow(group, "grp bigint, set bigint, n int")
    return stored(found.distinct(), "groups")


def shingles_of(docs: DataFrame, wanted: DataFrame, text: str, size: int) -> DataFrame:
    """Store ``set``, ``n``, ``first`` (hashes below ``FIRST``) and ``tokens`` (all hashes) of the wanted sets and of a few others.

    The wanted ids go to the tasks as a bitmap of ``COUNTERS`` cells, whatever their number.
    """
    cells = np.zeros(COUNTERS, bool)
    cells[wanted.select(F.pmod("set", F.lit(COUNTERS)).cast("int").alias("cell")).distinct().toPandas()["cell"].to_numpy(np.int64)] = True
    shared = docs.sparkSession.sparkContext.broadcast(np.packbits(cells))

    def collect(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        marked, seen = np.unpackbits(shared.value), set()
        ids, sizes, first, tokens, total = [], [], [], [], 0
        block = lambda: pa.record_batch([pa.array(ids, pa.int64()), pa.array(sizes, pa.int32()), pa.array(first, pa.binary()), pa.array(tokens, pa.binary())], names=["set", "n", "first", "tokens"])
        for batch in small_batches(batches):
            for x in shingle_sets(batch.column(0), size):
                me = _set_id(x)
                if marked[me % COUNTERS] and me not in seen and len(x):
                    seen.add(me)
                    ids.append(me)
                    sizes.append(len(x))
                    first.append(x[: np.searchsorted(x, FIRST)].tobytes())
                    tokens.append(x.tobytes())
                    total += len(x)
                    if total > FLUSH_TOKENS:
                        yield block()
                        ids, sizes, first, tokens, total = [], [], [], [], 0
        yield block()

    return stored(docs.select(F.col(text).alias("text")).mapInArrow(collect, "set bigint, n int, first binary, tokens binary").dropDuplicates(["set"]), "shingles")


def _bits(signatures: np.ndarray) -> np.ndarray:
    return np.bitwise_count(signatures).sum(axis=-1, dtype=np.int64)


def similar_pairs(n: np.ndarray, component: np.ndarray, signatures: np.ndarray, percent: int) -> np.ndarray:
    """Pairs of positions whose sets may be similar and are in different components, by a signature tree."""
    order = np.lexsort((component, n))
    low, own, sign = n[order].astype(np.int64), component[order], signatures[order]
    levels = [(low, low, low - _bits(sign), own, own, sign)]
    while len(levels[-1][0]) > 1:
        at = np.arange(0, len(levels[-1][0]), FANOUT)
        a, b, extra, c, d, s = levels[-1]
        levels.append((np.minimum.reduceat(a, at), np.maximum.reduceat(b, at), np.maximum.reduceat(extra, at), np.minimum.reduceat(c, at), np.maximum.reduceat(d, at), np.bitwise_or.reduceat(s, at, axis=0)))

    def alive(level: int, i: np.ndarray, j: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Node pairs that may hold a link.  ``extra`` bounds the shingles that share a bit with others of their set."""
        least, most, extra, first, last, s = levels[level]
        keep = (i <= j) & (most[i] * 100 >= least[j] * percent) & ~((first[i] == last[i]) & (first[j] == last[j]) & (first[i] == first[j]))
        i, j = i[keep], j[keep]
        parts = [np.zeros(0, bool)]
        for k in range(0, len(i), 1 << 15):
            x, y = i[k : k + (1 << 15)], j[k : k + (1 << 15)]
            overlap = _bits(s[x] & s[y]) + np.minimum(extra[x], extra[y])
            parts.append(overlap * (100 + percent) >= percent * (least[x] + least[y]))
        keep = np.concatenate(parts)
        return i[keep], j[keep]

    top = len(levels) - 1
    pending, found = [(top, np.zeros(1, np.int64), np.zeros(1, np.int64))], []
    while pending:
        level, i, j = pending.pop()
        i, j = alive(level, i, j)
        if level == 0:
            found.append(np.stack([i, j], axis=1)[i != j])
            continue
        step = np.arange(FANOUT)
        for k in range(0, len(i), 4096):
            x = np.repeat(i[k : k + 4096] * FANOUT, FANOUT * FANOUT) + np.tile(np.repeat(step, FANOUT), len(i[k : k + 4096]))
            y = np.repeat(j[k : k + 4096] * FANOUT, FANOUT * FANOUT) + np.tile(step, FANOUT * len(j[k : k + 4096]))
            real = (x < len(levels[level - 1][0])) & (y < len(levels[level - 1][0]))
            pending.append((level - 1, x[real], y[real]))
    return order[np.concatenate(found)] if found else np.zeros((0, 2), np.int64)


def tree_pairs(groups: DataFrame, percent: int) -> DataFrame:
    """Different pairs (``a``, ``b``) from the signature trees of all groups.

    ``groups`` has ``grp``, ``set``, ``n``, ``component`` and ``signature``.  A group of over
    ``GROUP_LIMIT`` sets is split into blocks, and each pair of blocks gets a tree of its own.
    """
    sizes = groups.groupBy("grp").agg(F.ceil(F.count("*") / GROUP_LIMIT).cast("int").alias("blocks"))
    block = F.pmod(F.xxhash64("set"), F.col("blocks")).cast("int")
    split = (
        groups.join(sizes, "grp").withColumn("own", block).withColumn("other", F.explode(F.sequence(F.lit(0), F.col("blocks") - 1)))
        .select("grp", F.least("own", "other").alias("i"), F.greatest("own", "other").alias("j"), "set", "n", "component", "signature")
    )

    def search(rows: pa.Table) -> pa.Table:
        sets = rows["set"].to_numpy()
        signatures = np.frombuffer(b"".join(rows["signature"].to_pylist()), np.uint64).reshape(-1, SIGNATURE_WORDS)
        pairs = sets[similar_pairs(rows["n"].to_numpy(), rows["component"].to_numpy(), signatures, percent)]
        return pa.table({"a": pa.array(pairs.min(axis=1)), "b": pa.array(pairs.max(axis=1))})

    return split.groupBy("grp", "i", "j").applyInArrow(search, "a bigint, b bigint").distinct()


def possible_pairs(pairs: DataFrame, signatures: DataFrame, percent: int) -> DataFrame:
    """Store the pairs (``a``, ``b``) whose sizes, signatures and sketches allow a link."""

    def possible(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            n, m = (batch.column(i).to_numpy().astype(np.int64) for i in (2, 3))
            s, t = (np.frombuffer(b"".join(batch.column(i).to_pylist()), np.uint64).reshape(-1, SIGNATURE_WORDS) for i in (4, 5))
            overlap = _bits(s & t) + np.minimum(n - _bits(s), m - _bits(t))
            left = batch.filter(pa.array(overlap * (100 + percent) >= percent * (n + m)))
            keep = [
                _most_shared(n, low_n, x, m, low_m, y) * (100 + percent) >= percent * (n + m)
                for n, m, low_n, low_m, x, y in zip(*(left.column(i).to_pylist() for i in (2, 3, 6, 7, 8, 9)), strict=True)
            ]
            yield pa.RecordBatch.from_arrays(left.columns[:2], names=["a", "b"]).filter(pa.array(keep, pa.bool_()))

    columns = ("n", "signature", "low", "sketch")
    side = lambda of: signatures.select(F.col("set").alias(of), *(F.col(c).alias(f"{c}_{of}") for c in columns))
    both = pairs.join(side("a"), "a").join(side("b"), "b").select("a", "b", *(f"{c}_{of}" for c in columns for of in "ab"))
    return stored(both.mapInArrow(possible, "a bigint, b bigint"), "pairs")


def similar(pairs: DataFrame, docs: DataFrame, text: str, size: int, percent: int) -> DataFrame:
    """Store the pairs that are similar, by a comparison of all their shingles.

    The shingles with the lowest hashes are compared first: pairs that differ too much in these
    can't be similar whatever the rest, so only likely pairs move whole sets.
    """
    if pairs.isEmpty():
        return pairs
    shingles = shingles_of(docs, pairs.select(F.explode(F.array("a", "b")).alias("set")), text, size)

    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            keep = []
            for n, m, x, y in zip(*(batch.column(i).to_pylist() for i in range(2, 6)), strict=True):
                x, y = np.frombuffer(x, np.uint64), np.frombuffer(y, np.uint64)
                most = len(x) + len(y) - len(np.union1d(x, y)) + min(n - len(x), m - len(y))
                keep.append(most * (100 + percent) >= percent * (n + m))
            yield pa.RecordBatch.from_arrays(batch.columns[:2], names=["a", "b"]).filter(pa.array(keep, pa.bool_()))

    left = pairs
    for part in ("first", "tokens"):
        side = lambda of, part=part: shingles.select(F.col("set").alias(of), F.col("n").alias(f"n_{of}"), F.col(part).alias(f"part_{of}"))
        both = left.join(side("a"), "a").join(side("b"), "b").select("a", "b", "n_a", "n_b", "part_a", "part_b")
        left = stored(both.mapInArrow(compare, "a bigint, b bigint"), "links")
    return left


def near_duplicates(docs: DataFrame, text: str = "text", key: str = "doc_id", size: int = SHINGLE_WORDS, percent: int = PERCENT) -> DataFrame:
    """One row for each document: ``key``, ``n_shingles`` and ``component_id``.

    ``component_id`` is the smallest key that links lead to, the document's own included.  Texts
    that are null or have no word have an empty set, which is linked with nothing.  Documents with
    a null key take part; a component of nothing but null keys has a null id.  Rows that repeat a
    key are each returned.
    """
    described = describe_sets(docs, text, key, size)
    rows = described.where("cells is null")
    total = rows.agg(F.sum("n")).first()[0] or 0
    buckets = max(int(docs.sparkSession.conf.get("spark.sql.shuffle.partitions")), total * (100 - percent) // 100 // BUCKET_TOKENS)
    groups = candidate_groups(docs, commonness(described), buckets, text, size, percent)
    signatures = stored(rows.where("n > 0").select("set", "n", "signature", "low", "sketch").dropDuplicates(["set"]), "signatures")

    # The most typical set of a group is the one with the largest share of its shingles in groups.
    typical = groups.groupBy("set").agg((F.count("*") / F.first("n")).alias("share"))
    centres = groups.join(typical, "set").groupBy("grp").agg(F.max(F.struct("share", "set"))["set"].alias("centre"))
    stars = groups.join(centres, "grp").where("set != centre").select(F.least("set", "centre").alias("a"), F.greatest("set", "centre").alias("b")).distinct()
    links = similar(possible_pairs(stars, signatures, percent), docs, text, size, percent)
    joined = components(links)

    known = groups.join(joined.withColumnRenamed("node", "set"), "set", "left").withColumn("component", F.coalesce("component", "set"))
    mixed = known.groupBy("grp").agg(F.min("component").alias("low"), F.max("component").alias("high"), F.count("*").alias("sets")).where("low != high and sets > 2").select("grp")
    open_groups = known.join(mixed, "grp").join(signatures.select("set", "signature"), "set")
    more = possible_pairs(tree_pairs(open_groups, percent).join(stars, ["a", "b"], "left_anti"), signatures, percent)
    joined = components(links.unionByName(similar(more, docs, text, size, percent)))

    # Copies share their set's component; a set without words is a component for each document.
    in_component = rows.join(joined.withColumnRenamed("node", "set"), "set", "left").withColumn("component", F.coalesce("component", "set"))
    least = in_component.where("n > 0").groupBy("component").agg(F.min("key").alias("least"))
    return in_component.join(least, "component", "left").select(F.col("key").alias(key), F.col("n").cast("long").alias("n_shingles"), F.when(F.col("n") > 0, F.col("least")).otherwise(F.col("key")).alias("component_id"))
