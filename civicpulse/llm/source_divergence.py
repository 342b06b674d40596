"""Measures how far the wording of a source departs from the other sources of its language.

Each task folds whole documents into stripes: for every term of a language its document frequency and
its count in each source.  The stripes are kept in hash tables, written out when these grow large, and
merged by term.  The divergences are added up from the merged stripes of the terms that are kept.
"""

from __future__ import annotations

from collections import Counter
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from civicpulse.llm.common import stored

MIN_DOCS = 3
TOP_TERMS = 200
HELD_COUNTS = 1 << 20
CHUNK_BYTES = 1 << 22
STRIPE = "lang int, term binary, docs long, sources array<int>, counts array<long>"
# A-Z in lower case; every other ASCII character but a-z parts terms
TERM_BYTES = bytes(b + 32 if 65 <= b <= 90 else b if 97 <= b <= 122 or b >= 128 else 32 for b in range(256))


def _terms(text: bytes) -> Iterator[list[bytes]]:
    """The terms of a text, a long one in several lists."""
    text, start = text.translate(TERM_BYTES), 0
    while start < len(text):
        end = text.find(b" ", start + CHUNK_BYTES) if len(text) > start + CHUNK_BYTES else -1
        end = len(text) if end < 0 else end
        yield text[start:end].split()
        start = end


def _stripes(lang: int, docs: Counter, sources: dict[int, Counter]) -> Iterator[pa.RecordBatch]:
    """The counts of a language as one stripe per term."""
    number = dict(zip(docs, range(len(docs)), strict=True))
    term = np.concatenate([np.fromiter(map(number.__getitem__, c), np.int64, len(c)) for c in sources.values()])
    source = np.repeat(np.array(list(sources), np.int32), [len(c) for c in sources.values()])
    count = np.concatenate([np.fromiter(c.values(), np.int64, len(c)) for c in sources.values()])
    order = np.argsort(term, kind="stable")
    ends = pa.array(np.append(0, np.cumsum(np.bincount(term, minlength=len(docs)))), pa.int32())
    columns = [pa.array(np.full(len(docs), lang, np.int32)), pa.array(list(docs), pa.binary()), pa.array(list(docs.values()), pa.int64()), pa.ListArray.from_arrays(ends, pa.array(source[order])), pa.ListArray.from_arrays(ends, pa.array(count[order]))]
    whole = pa.RecordBatch.from_arrays(columns, names=["lang", "term", "docs", "sources", "counts"])
    for at in range(0, len(whole), 50_000):
        yield whole.slice(at, 50_000)


def _merged(rows: pa.Table) -> pa.RecordBatch:
    """Rows sorted by language and term, with the stripes of one term added up."""
    rows = rows.combine_chunks()
    lang, term, docs, sources, counts = (rows.column(i).chunk(0) for i in range(5))
    new = np.ones(len(rows), bool)
    new[1:] = pc.or_(pc.not_equal(lang[1:], lang[:-1]), pc.not_equal(term[1:], term[:-1])).to_numpy(zero_copy_only=False)
    first, owner = np.flatnonzero(new), np.repeat(np.cumsum(new) - 1, pc.list_value_length(sources).to_numpy())
    source, count = sources.flatten().to_numpy(), counts.flatten().to_numpy()
    order = np.lexsort((source, owner))
    owner, source = owner[order], source[order]
    start = np.flatnonzero(np.append(True, (owner[1:] != owner[:-1]) | (source[1:] != source[:-1])))
    ends = pa.array(np.append(0, np.cumsum(np.bincount(owner[start], minlength=len(first)))), pa.int32())
    return pa.RecordBatch.from_arrays(
        [lang.take(pa.array(first)), term.take(pa.array(first)), pa.array(np.add.reduceat(docs.to_numpy(), first)), pa.ListArray.from_arrays(ends, pa.array(source[start])), pa.ListArray.from_arrays(ends, pa.array(np.add.reduceat(count[order], start)))],
        names=rows.schema.names,
    )


def shares(count: np.ndarray, total: np.ndarray | int) -> np.ndarray:
    """1 + floor(10 ** 9 * ``count`` / ``total``), three digits at a time so that no product overflows."""
    share, rest = np.zeros_like(count), count
    for _ in range(3):
        digits, rest = np.divmod(rest * 1000, total)
        share = share * 1000 + digits
    return share + 1


def divergence(p: np.ndarray, q: np.ndarray) -> np.ndarray:
    return (p - q) ** 2 // q


def source_divergences(docs: DataFrame, min_docs: int = MIN_DOCS, top: int = TOP_TERMS) -> DataFrame:
    """How the sources of every language differ, as rows (lang, source, part, item, value, rank).

    Terms are runs of letters and non-ASCII characters, A-Z in lower case; a language keeps those that
    occur in at least ``min_docs`` of its documents.  A term's share p of a source is 1 + floor(10^9 *
    (count + 1) / (n + v)), for n uses of the v kept terms in that source.  Two shares diverge by
    floor((p - q)^2 / q).

    * part "pair": ``value`` adds this up over all kept terms for each other source of the language,
      ``item``, whose share is q;
    * part "term": the ``top`` terms that the source uses more than its language does, whose share is q.

    Ranks start at 1 for the greatest value, ties by item.  Null text, lang and source count as ''.
    Repeated rows are documents of their own, other columns are ignored, an empty table gives no rows.
    The list of sources by language, of which the result holds every pair, is sent to all tasks.
    """
    spark = docs.sparkSession
    rows = docs.select(*[F.coalesce(c, F.lit("")).alias(c) for c in ("lang", "source", "text")])
    groups = sorted(tuple(r) for r in rows.select("lang", "source").distinct().collect())
    langs = sorted({lang for lang, _ in groups})
    names = [[source for own, source in groups if own == lang] for lang in langs]
    place = {(lang, source): (n, names[n].index(source)) for n, lang in enumerate(langs) for source in names[n]}

    def fold(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        docs: dict[int, Counter] = {}
        counts: dict[int, dict[int, Counter]] = {}
        held = 0
        for batch in batches:
            for lang, source, text in zip(batch.column("lang").to_pylist(), batch.column("source").to_pylist(), batch.column("text").cast(pa.binary()), strict=True):
                lang, source = place[lang, source]
                found, uses, seen = docs.setdefault(lang, Counter()), counts.setdefault(lang, {}).setdefault(source, Counter()), set()
                held -= len(found) + len(uses)
                for terms in _terms(text.as_py()):
                    uses.update(terms)
                    seen.update(terms)
                found.update(seen)
                held += len(found) + len(uses)
                if held > HELD_COUNTS:
                    for n in docs:
                        yield from _stripes(n, docs[n], counts[n])
                    docs, counts, held = {}, {}, 0
        for n in docs:
            yield from _stripes(n, docs[n], counts[n])

    def merge(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        last = None
        for batch in batches:
            if len(batch):
                done = _merged(pa.Table.from_batches([batch] if last is None else [last, batch]))
                last = done.slice(len(done) - 1)  # the next batch may go on with this term
                done = done.slice(0, len(done) - 1)
                yield done.filter(pc.greater_equal(done.column("docs"), min_docs))
        if last is not None:
            yield last.filter(pc.greater_equal(last.column("docs"), min_docs))

    kept = stored(rows.mapInArrow(fold, STRIPE).repartition("lang", "term").sortWithinPartitions("lang", "term").mapInArrow(merge, STRIPE), "term-stripes")
    n_terms = [0] * len(langs)
    for r in kept.groupBy("lang").count().collect():
        n_terms[r.lang] = r["count"]
    uses = [np.zeros(len(own), np.int64) for own in names]
    for r in kept.select("lang", F.explode(F.arrays_zip("sources", "counts")).alias("use")).groupBy("lang", "use.sources").agg(F.sum("use.counts").alias("n")).collect():
        uses[r.lang][r.sources] = r.n

    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        pairs: dict[int, np.ndarray] = {}
        best: dict[tuple[int, int], list[tuple[int, bytes]]] = {}
        for batch in batches:
            for lang in pc.unique(batch.column("lang")).to_pylist():
                own = batch.filter(pc.equal(batch.column("lang"), lang))
                n = len(names[lang])
                step = max(1, (1 << 20) // n)
                for part in (own.slice(at, step) for at in range(0, len(own), step)):
                    term, sources = part.column("term"), part.column("sources")
                    count = np.zeros((len(part), n), np.int64)
                    count[np.repeat(np.arange(len(part)), pc.list_value_length(sources).to_numpy()), sources.flatten().to_numpy()] = part.column("counts").flatten().to_numpy()
                    p = shares(count + 1, uses[lang] + n_terms[lang])
                    q = shares(count.sum(1) + 1, int(uses[lang].sum()) + n_terms[lang])
                    sums = pairs.setdefault(lang, np.zeros((n, n), np.int64))
                    for source in range(n):
                        sums[source] += divergence(p[:, [source]], p).sum(0)
                        value = divergence(p[:, source], q)
                        top_terms = best.setdefault((lang, source), [])
                        least = top_terms[-1][0] if len(top_terms) == top else 0
                        more = np.flatnonzero((count[:, source] > 0) & (p[:, source] > q) & (-value <= least))
                        if len(more):
                            top_terms += zip((-value[more]).tolist(), term.take(pa.array(more)).to_pylist(), strict=True)
                            best[lang, source] = sorted(top_terms)[:top]
        found = [(langs[k], names[k][a], "pair", names[k][b], int(sums[a, b])) for k, sums in pairs.items() for a in range(len(sums)) for b in range(len(sums)) if a != b]
        found += [(langs[k], names[k][a], "term", term.decode(), -value) for (k, a), terms in best.items() for value, term in terms]
        for at in range(0, len(found), 50_000):
            yield pa.RecordBatch.from_arrays([pa.array(c) for c in zip(*found[at : at + 50_000], strict=True)], names=["lang", "source", "part", "item", "value"])

    every = spark.createDataFrame(groups, "lang string, source string")
    others = every.withColumnRenamed("source", "item").join(every, "lang").where("source != item").select("lang", "source", F.lit("pair").alias("part"), "item", F.lit(0).cast("long").alias("value"))
    found = kept.mapInArrow(compare, "lang string, source string, part string, item string, value long").unionByName(others)
    added = found.groupBy("lang", "source", "part", "item").agg(F.sum("value").alias("value"))
    order = Window.partitionBy("lang", "source", "part").orderBy(F.desc("value"), "item")
    return added.withColumn("rank", F.row_number().over(order)).where((F.col("part") == "pair") | (F.col("rank") <= top))
