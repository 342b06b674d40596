"""Benchmark decontamination with a positional inverted index.

``build_index`` stores where the terms of the benchmark stand in the training texts: a row for
each term and block of documents, with the term's positions.  ``search`` then looks for windows of
benchmark words.  Within a block it takes the positions of a window's rarest term, shifts them by
the term's place in the window, and keeps those that the lists of the next rarer terms confirm.  A
window found word by word is an exact match; with each word up to ``slop`` places off, a proximity
match.

Documents of a block lie one after another on a common axis, with ``GAP`` free places between them,
which no term takes; so no match reaches over the end of a document.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import reduce

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from civicpulse.llm.common import row_numbers, stored, texts

WINDOW = 10
SLOP = 2
GAP = 16
BLOCK_WORDS = 1 << 21
QUERY_BYTES = 1 << 25

_KEPT = frozenset([*range(48, 58), *range(97, 123), *range(128, 256)])
_LOWER = bytes(c + 32 if 65 <= c <= 90 else c if c in _KEPT else 32 for c in range(256))


def words(text: str) -> list[bytes]:
    """Runs of ASCII letters and digits and of all other characters beyond ASCII, A-Z in lower case."""
    return text.encode("utf-8", "surrogatepass").translate(_LOWER).split()


def build_index(docs: DataFrame, terms: set[bytes], text: str = "text", key: str = "doc_id") -> DataFrame:
    """Store the postings of ``terms`` in all texts, and one row for each document.

    A posting row has ``block``, ``term`` and ``places`` (32-bit integers on the block's axis).  A
    document row has no term but ``row`` (its own id), the key, ``n_words`` and ``first``, its first
    place.  A null text has no words.
    """
    shared = docs.sparkSession.sparkContext.broadcast(sorted(terms))
    schema = T.StructType([T.StructField("block", T.LongType()), T.StructField("term", T.BinaryType()), T.StructField("n", T.LongType()), T.StructField("places", T.BinaryType()), T.StructField("row", T.LongType()), T.StructField("key", docs.schema[key].dataType), T.StructField("n_words", T.LongType()), T.StructField("first", T.LongType())])

    def index(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        names = shared.value
        number = {t: i for i, t in enumerate(names)}
        blocks, rows = row_numbers(), row_numbers()

        def block(keys: pa.Array, found: list[np.ndarray], sizes: list[int]) -> pa.RecordBatch:
            at = np.cumsum(np.array(sizes) + GAP) - np.array(sizes) - GAP
            ids = np.concatenate(found)
            place = np.concatenate([np.arange(len(x)) + a for x, a in zip(found, at, strict=True)])
            known = ids >= 0
            ids, place = ids[known], place[known].astype("<i4")
            order = np.argsort(ids, kind="stable")
            own, start = np.unique(ids[order], return_index=True)
            lists = np.split(place[order], start[1:]) if len(own) else []
            n, k, me = len(own), len(keys), next(blocks)
            return pa.RecordBatch.from_arrays([
                pa.array([me] * (n + k)), pa.array([names[i] for i in own] + [None] * k, pa.binary()), pa.array([len(x) for x in lists] + [None] * k, pa.int64()), pa.array([x.tobytes() for x in lists] + [None] * k, pa.binary()),
                pa.array([None] * n + [next(rows) for _ in range(k)], pa.int64()), pa.concat_arrays([pa.nulls(n, keys.type), keys]), pa.array([None] * n + sizes, pa.int64()), pa.array([None] * n + at.tolist(), pa.int64()),
            ], names=schema.names)

        for batch in batches:
            found, sizes, start, total = [], [], 0, 0
            for i, x in enumerate(texts(batch.column(1))):
                own = words(x)
                found.append(np.array([number.get(w, -1) for w in own], np.int64))
                sizes.append(len(own))
                total += len(own)
                if total >= BLOCK_WORDS:
                    yield block(batch.column(0).slice(start, i + 1 - start), found, sizes)
                    found, sizes, start, total = [], [], i + 1, 0
            if sizes:
                yield block(batch.column(0).slice(start), found, sizes)

    return stored(docs.select(F.col(key).alias("key"), F.col(text).alias("text")).mapInArrow(index, schema), "postings")


def windows(items: list[tuple[str, str]], size: int = WINDOW) -> dict[tuple[bytes, ...], list[str]]:
    """Each run of ``size`` words, or a shorter text as a whole, with the items that hold it."""
    out: dict[tuple[bytes, ...], set[str]] = {}
    for item, text in items:
        own = words(text or "")
        for i in range(max(1, len(own) - size + 1) if own else 0):
            out.setdefault(tuple(own[i : i + size]), set()).add(item)
    return {w: sorted(x) for w, x in out.items()}


def search(index: DataFrame, wanted: dict[tuple[bytes, ...], list[str]], slop: int = SLOP) -> DataFrame:
    """For every document: ``row``, ``key``, ``n_words``, the hit word ranges and the items found.

    ``hits`` are ranges of word numbers (end exclusive) inside exact matches, without overlap;
    ``items`` have an exact match, ``near_items`` a proximity match of a whole window or an exact
    one.
    """
    if not 0 <= slop < GAP // 2:
        raise ValueError(f"slop must be from 0 to {GAP // 2 - 1}")
    frequency = {r["term"]: r["n"] for r in index.where("term is not null").groupBy("term").agg(F.sum("n").alias("n")).collect()}
    # The rarest term comes first.  A window with a term that the corpus lacks has no match.
    plan = [(sorted(enumerate(map(bytes, w)), key=lambda x: (frequency[x[1]], x[0])), len(w), items) for w, items in wanted.items() if all(t in frequency for t in w)]
    shared = index.sparkSession.sparkContext.broadcast(plan)
    key = index.schema["key"].dataType
    schema = T.StructType([T.StructField("row", T.LongType()), T.StructField("key", key), T.StructField("n_words", T.LongType()), T.StructField("hits", T.ArrayType(T.StructType([T.StructField("start", T.LongType()), T.StructField("end", T.LongType())]))), T.StructField("items", T.ArrayType(T.StringType())), T.StructField("near_items", T.ArrayType(T.StringType()))])

    def intersect(block: pa.Table) -> pa.Table:
        is_doc = pc.is_null(block["term"])
        docs, postings = block.filter(is_doc).sort_by("first"), block.filter(pc.invert(is_doc))
        places = {t: np.frombuffer(p, "<i4") for t, p in zip(postings["term"].to_pylist(), postings["places"].to_pylist(), strict=True)}
        first = docs["first"].to_numpy()
        sizes = docs["n_words"].to_numpy()
        spans: list[list[tuple[int, int]]] = [[] for _ in first]
        items: list[set[str]] = [set() for _ in first]
        near: list[set[str]] = [set() for _ in first]
        for terms, size, names in shared.value:
            if any(t not in places for _, t in terms):
                continue
            at = places[terms[0][1]].astype(np.int64) - terms[0][0]
            exact = np.ones(len(at), bool)
            for offset, t in terms[1:]:
                own = places[t]
                i = np.searchsorted(own, at + offset - slop)
                j = np.searchsorted(own, at + offset)
                hold = (i < len(own)) & (own[np.minimum(i, len(own) - 1)] <= at + offset + slop)
                exact = (exact & (j < len(own)) & (own[np.minimum(j, len(own) - 1)] == at + offset))[hold]
                at = at[hold]
                if not len(at):
                    break
            for a, e in zip(at.tolist(), exact.tolist(), strict=True):
                d = int(np.searchsorted(first, a + terms[0][0], "right")) - 1
                a -= int(first[d])
                if a < -slop or a + size > int(sizes[d]) + slop:
                    continue
                near[d].update(names)
                if e:
                    spans[d].append((a, a + size))
                    items[d].update(names)
        return pa.Table.from_arrays([docs["row"], docs["key"], docs["n_words"], pa.array([_union(x) for x in spans], pa.list_(pa.struct([("start", pa.int64()), ("end", pa.int64())]))), pa.array([sorted(x) for x in items], pa.list_(pa.string())), pa.array([sorted(x) for x in near], pa.list_(pa.string()))], names=schema.names)

    return index.groupBy("block").applyInArrow(intersect, schema)


def _union(spans: list[tuple[int, int]]) -> list[dict[str, int]]:
    out: list[dict[str, int]] = []
    for a, b in sorted(set(spans)):
        if out and a <= out[-1]["end"]:
            out[-1]["end"] = max(b, out[-1]["end"])
        else:
            out.append({"start": a, "end": b})
    return out


def find_contamination(docs: DataFrame, benchmark: DataFrame, text: str = "text", key: str = "doc_id", item: str = "item_id", item_text: str = "text", slop: int = SLOP) -> DataFrame:
    """Exact and proximity matches of the benchmark in every whole text, one row for each document.

    The benchmark goes to the tasks in blocks of about ``QUERY_BYTES``, whatever its size; each is
    searched in all documents.  Items with a null id are ignored, and those without words have no
    window.  ``key``, ``n_words``, ``n_hit`` (words inside exact matches), ``items`` and
    ``near_items`` are returned.
    """
    wanted = benchmark.select(F.col(item).cast("string").alias("item"), F.col(item_text).alias("text")).where("item is not null and text is not null")
    size = wanted.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    parts = 1 + size // QUERY_BYTES
    found = []
    for i in range(parts):
        rows = wanted.where(F.pmod(F.xxhash64("item", "text"), F.lit(parts)) == i).collect()
        queries = windows([(r["item"], r["text"]) for r in rows])
        found.append(search(build_index(docs, {t for w in queries for t in w}, text, key), queries, slop))
    if parts == 1:
        joined = found[0]
    else:
        together = lambda c: F.array_sort(F.array_distinct(F.flatten(F.collect_list(c)))).alias(c)
        joined = reduce(DataFrame.unionByName, found).groupBy("row").agg(F.max("key").alias("key"), F.max("n_words").alias("n_words"), *map(together, ("hits", "items", "near_items")))
    # Ranges are sorted by start: each adds the words after the furthest end so far.
    hit = F.aggregate(
        "hits", F.struct(F.lit(0).cast("long").alias("n"), F.lit(0).cast("long").alias("end")),
        lambda s, x: F.struct((s["n"] + F.greatest(F.lit(0), x["end"] - F.greatest(s["end"], x["start"]))).alias("n"), F.greatest(s["end"], x["end"]).alias("end")),
        lambda s: s["n"],
    )
    return joined.select(F.col("key").alias(key), "n_words", hit.alias("n_hit"), "items", "near_items")
