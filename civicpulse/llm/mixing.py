"""Mixes the sources of a corpus to target weights.

The words of each source are packed into blocks of fixed length.  The mix is a sequence of slots:
each source deals its slots to the output shards by one multinomial draw, so every shard holds a
random mixture while every source comes out at its target.  A pseudorandom permutation maps the
slots of a source to its blocks, and blocks and slots are joined by the block's index.

Null texts have no words, a null source is a source of its own, and repeated rows are documents of
their own.  An empty table gives an empty mix.  Columns other than doc_id, text and source are ignored.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from civicpulse.llm.common import stored
from civicpulse.llm.word_hashes import mix as spread

WORD = r"[^\x20\x09-\x0D]+"
BLOCK_WORDS = 2048
SHARD_SLOTS = 1 << 16
MOST = 3
BUCKETS = 1 << 16
ROUNDS = 32


def permuted(index: np.ndarray, size: np.ndarray, key: np.ndarray) -> np.ndarray:
    """Where a permutation of 0 .. size-1, chosen by ``key``, puts ``index``.

    In each round a number and its mirror image about a random point change places or not; both
    decide by the same hash, so that no two numbers ever meet.
    """
    x, size = index.astype(np.uint64), size.astype(np.uint64)
    for r in range(ROUNDS):
        own = spread(key.astype(np.uint64) + np.uint64(2 * r + 1))
        mirror = (own % size + size - x) % size
        swap = spread(np.maximum(x, mirror) ^ spread(own)) & np.uint64(1)
        x = np.where(swap == 1, mirror, x)
    return x.astype(np.int64)


def source_targets(sizes: DataFrame, weights: DataFrame, most: int = MOST) -> DataFrame:
    """Add to (source, source_size) the words that each source should have in the mix: ``target``.

    The mix is as large as all sources together and is shared by weight.  No target goes beyond
    ``most`` times the size of its source; the others share what is left by their weights.  A source
    without a positive weight gets nothing.  The windows hold one row per source.
    """
    named = weights.select(F.col("source").alias("_source"), F.col("weight").cast("double").alias("weight"))
    rows = sizes.join(named, F.col("source").eqNullSafe(F.col("_source")), "left").drop("_source")
    rows = rows.withColumn("weight", F.when(F.col("weight") > 0, F.col("weight")).otherwise(0)).withColumn("cap", F.when(F.col("weight") > 0, F.col("source_size") * most).otherwise(0))
    order = Window.orderBy(F.expr("try_divide(cap, weight)").asc_nulls_first(), "source")
    capped = F.coalesce(F.sum("cap").over(order.rowsBetween(Window.unboundedPreceding, -1)), F.lit(0))
    sharing = F.sum("weight").over(order.rowsBetween(0, Window.unboundedFollowing))
    every = Window.partitionBy()
    # the level rises while sources reach their cap and falls after the last one that does
    rows = rows.withColumn("total", F.sum("source_size").over(every)).withColumn("level", F.try_divide(F.col("total") - capped, sharing))
    return rows.select("source", "source_size", F.coalesce(F.least("cap", F.col("weight") * F.max("level").over(every)), F.lit(0)).cast("double").alias("target"))


def _deal_slots(targets: DataFrame, block_words: int, shard_slots: int, seed: int) -> DataFrame:
    """One row per slot of the mix: source, block, shard, order (in its shard) and limit (words it takes)."""
    size, goal = F.col("source_size"), F.round("target").cast("long")
    blocks = lambda n: F.ceil(n / block_words)
    rows = targets.where(goal > 0).select("source", F.xxhash64(F.lit(seed), "source").alias("key"), size.alias("size"), goal.alias("goal"), (F.floor(goal / size) * blocks(size) + blocks(goal % size)).alias("slots"))
    rows = rows.withColumn("shards", F.ceil(F.sum("slots").over(Window.partitionBy()) / shard_slots))

    def draw(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for i, row in enumerate(batch.to_pylist()):
                counts = np.random.default_rng(row["key"] % (1 << 64)).multinomial(row["slots"], np.full(row["shards"], 1 / row["shards"]))
                shard = np.flatnonzero(counts)
                own = batch.slice(i, 1).select(["source", "key", "size", "goal"]).take(pa.array(np.zeros(len(shard), np.int64)))
                yield pa.RecordBatch.from_arrays([*own.columns, pa.array(shard), pa.array((np.cumsum(counts) - counts)[shard]), pa.array(counts[shard])], names=[*own.schema.names, "shard", "first", "count"])

    def choose(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            key, size, goal, slot = (batch.column(c).to_numpy() for c in ("key", "size", "goal", "slot"))
            turn, at = np.divmod(slot, -(-size // block_words))
            full = size // block_words
            # the last, shorter block of a source always closes a turn through its blocks
            block = np.where(at < full, permuted(np.minimum(at, np.maximum(full - 1, 0)), np.maximum(full, 1), key.view(np.uint64) ^ spread(turn.astype(np.uint64))), full)
            limit = np.minimum(block_words, np.minimum(size, goal - turn * size) - at * block_words)
            order = spread(key.view(np.uint64) ^ slot.astype(np.uint64)).view(np.int64)
            yield pa.RecordBatch.from_arrays([batch.column("source"), pa.array(block), batch.column("shard"), pa.array(order), pa.array(limit)], names=["source", "block", "shard", "order", "limit"])

    dealt = rows.mapInArrow(draw, "source string, key long, size long, goal long, shard long, first long, count long")
    # a given number of partitions: the rows are few before they are expanded, so their size says nothing
    dealt = dealt.repartition(int(targets.sparkSession.conf.get("spark.sql.shuffle.partitions")), "source", "shard")
    slots = dealt.select("source", "key", "size", "goal", "shard", F.explode(F.expr("sequence(first, first + count - 1)")).alias("slot"))
    return slots.mapInArrow(choose, "source string, block long, shard long, order long, limit long")


def _taken(docs: DataFrame, weights: DataFrame, how: str, most: int, block_words: int, shard_slots: int, seed: int) -> DataFrame:
    """The pieces that blocks cut documents into, joined to the slots that take them."""
    size = F.coalesce(F.regexp_count("text", F.lit(WORD)), F.lit(0)).cast("long")
    sized = docs.select("doc_id", "source", "text", size.alias("size"), F.xxhash64(F.lit(seed), "doc_id", "text").alias("spot")).withColumn("bucket", F.pmod("spot", F.lit(BUCKETS)))
    # a source's documents follow each other in pseudorandom order, added up by bucket and then inside each
    sums = stored(sized.groupBy("source", "bucket").agg(F.sum("size").alias("own")), "mix-sizes")
    targets = source_targets(sums.groupBy("source").agg(F.sum("own").alias("source_size")), weights, most)
    ahead = sums.select(F.col("source").alias("_source"), F.col("bucket").alias("_bucket"), (F.sum("own").over(Window.partitionBy("source").orderBy("bucket")) - F.col("own")).alias("ahead"))
    known = targets.select(F.col("source").alias("_named"), "source_size", "target")
    ahead = ahead.join(known, F.col("_source").eqNullSafe(F.col("_named"))).drop("_named")
    inside = Window.partitionBy("source", "bucket").orderBy("spot", "doc_id")
    placed = sized.withColumn("row", F.row_number().over(inside)).withColumn("before", F.sum("size").over(inside.rowsBetween(Window.unboundedPreceding, 0)) - F.col("size"))
    placed = placed.join(ahead, F.col("source").eqNullSafe(F.col("_source")) & (F.col("bucket") == F.col("_bucket"))).withColumn("at", F.col("ahead") + F.col("before"))
    placed = placed.withColumn("words", F.regexp_extract_all("text", F.lit(WORD), F.lit(0)))
    held = F.when(F.col("size") > 0, F.expr(f"sequence(at div {block_words}, (at + size - 1) div {block_words})"))
    pieces = placed.select("*", F.explode_outer(held).alias("piece")).withColumn("first", F.greatest(F.lit(0), F.col("piece") * block_words - F.col("at")))
    pieces = pieces.withColumn("place", F.col("at") + F.col("first") - F.col("piece") * block_words)
    pieces = pieces.withColumn("length", F.least(F.col("size") - F.col("first"), block_words - F.col("place"))).withColumn("words", F.expr("slice(words, int(first) + 1, int(length))"))
    slots = _deal_slots(targets, block_words, shard_slots, seed).withColumnRenamed("source", "_from")
    joined = pieces.join(slots, F.col("source").eqNullSafe(F.col("_from")) & (F.col("piece") == F.col("block")), how)
    return joined.withColumn("n_words", F.when(F.col("limit") > F.col("place"), F.least("length", F.col("limit") - F.col("place"))).otherwise(0))


def mix(docs: DataFrame, weights: DataFrame, most: int = MOST, block_words: int = BLOCK_WORDS, shard_slots: int = SHARD_SLOTS, seed: int = 0) -> DataFrame:
    """The mixed corpus, one row per piece of a document: shard, order, place, doc_id, source, first, n_words, text.

    ``weights`` has the columns source and weight.  Sorted by order and place, the rows of a shard
    give its words; each slot of the shard has one ``order`` and up to ``block_words`` words.  A piece
    starts at word ``first`` of its document, and its words are joined by one space.  A source is
    taken from start to end, in a new order of blocks, before any of it repeats, so no document is
    taken more than ``most`` times.  The same rows and ``seed`` give the same mix.
    """
    taken = _taken(docs, weights, "inner", most, block_words, shard_slots, seed).where("n_words > 0")
    return taken.select("shard", "order", "place", "doc_id", "source", "first", "n_words", F.array_join(F.expr("slice(words, 1, int(n_words))"), " ").alias("text"))


def mixed_words(docs: DataFrame, weights: DataFrame, most: int = MOST, block_words: int = BLOCK_WORDS, shard_slots: int = SHARD_SLOTS, seed: int = 0) -> DataFrame:
    """How much of every document the mix takes: doc_id, source, size, source_size, target and taken.

    One row per row of ``docs``, also where nothing is taken.  ``target`` is that of the whole source.
    """
    taken = _taken(docs, weights, "left", most, block_words, shard_slots, seed)
    rows = taken.groupBy("source", "bucket", "row", "doc_id", "size", "source_size", "target").agg(F.coalesce(F.sum("n_words"), F.lit(0)).alias("taken"))
    return rows.select("doc_id", "source", "size", "source_size", "target", "taken")
