"""SentencePiece encoding and decoding with a relational lattice.

Pre-tokens are encoded in DataFrame operations: their substrings up to the length of the longest
piece are exploded and joined to the table of pieces; the pieces found, the edges of a lattice, are
grouped by pre-token and folded into one path with ``aggregate``.

The path is the one that a byte-pair model takes: edges in the order of the merges, each applied if
it joins two neighbouring parts.  A Viterbi fold over the same edges gives the best sum of scores
instead, which is another path for many words.

The most frequent pre-tokens, a fixed number, are encoded once and looked up inside the tasks that
read the texts.  The others travel to the lattice beside what is already encoded of their document,
so each document is read and moved once.  Which pre-tokens count as frequent changes the work, never
the ids.
"""

from __future__ import annotations

import re
import zlib
from collections import Counter
from collections.abc import Callable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from civicpulse.llm.common import small_batches, stored, texts
from civicpulse.llm.token_counts import COARSE, pre_token_pattern

COMMON_PRE_TOKENS = 1 << 18
COMMON_LENGTH = 64
FLUSH_AT = 1 << 18
TASK_PRE_TOKENS = 1 << 15
BATCH_ROWS = 500


@dataclass
class Pieces:
    """The vocabulary of a byte-pair model: text, id and merge order of each piece, and the ids of single bytes."""

    text: list[str]
    ids: list[int]
    order: list[int]
    byte_ids: list[int]
    pattern: str

    @property
    def table(self) -> dict[int, bytes]:
        return {i: bytes([b]) for b, i in enumerate(self.byte_ids)} | {i: p.encode() for p, i in zip(self.text, self.ids, strict=True)}


def read_pieces(model: bytes) -> Pieces:
    """Read the vocabulary from the content of a SentencePiece model file."""
    from sentencepiece import SentencePieceProcessor

    sp = SentencePieceProcessor(model_proto=model)
    byte_ids = [sp.piece_to_id(f"<0x{b:02X}>") for b in range(256)]
    if not all(map(sp.is_byte, byte_ids)):
        raise ValueError("the vocabulary has no pieces for single bytes")
    ids = [i for i in range(sp.get_piece_size()) if not (sp.is_control(i) or sp.is_unknown(i) or sp.is_byte(i))]
    text = [sp.id_to_piece(i).replace("▁", " ") for i in ids]
    if any("\n" in p for p in text):
        raise ValueError("the vocabulary has pieces with a line feed")
    place = {s: i for i, s in enumerate(sorted({sp.get_score(i) for i in ids}, reverse=True))}
    return Pieces(text, ids, [place[sp.get_score(i)] for i in ids], byte_ids, pre_token_pattern(text))


def words(text: str) -> list[str]:
    """What lies between the single spaces of a text; of several spaces all but one stay with the next part."""
    text = text.replace("▁", " ")
    if "  " in text or text[:1] == " " or text[-1:] == " ":
        return [w[1:] for w in re.findall(COARSE, " " + text)]
    return text.split(" ") if text else []


def frequent_pre_tokens(docs: DataFrame, pattern: str, text: str = "text") -> DataFrame:
    """``token`` and ``uses`` of the pre-tokens that occur more than once in a task; under an empty ``token`` the number of all."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        find, seen = re.compile(pattern).findall, Counter()

        def rows() -> pa.RecordBatch:
            uses = Counter()
            for w, n in seen.items():
                for t in find(" " + w):
                    uses[t] += n
            often = {t: n for t, n in uses.items() if n > 1 and len(t) <= COMMON_LENGTH} | {"": len(uses)}
            return pa.record_batch([pa.array(often.keys(), pa.string()), pa.array(often.values(), pa.int64())], names=["token", "uses"])

        for batch in small_batches(batches):
            for x in texts(batch.column(0)):
                seen.update(words(x))
                if len(seen) > FLUSH_AT:
                    yield rows()
                    seen.clear()
        yield rows()

    return docs.select(F.col(text).alias("text")).mapInArrow(count, "token string, uses bigint").groupBy("token").agg(F.sum("uses").alias("uses"))


def encode_pre_tokens(tokens: DataFrame, pieces: Pieces, partitions: int) -> DataFrame:
    """``row``, ``nth``, ``token`` and ``ids`` of each different (``row``, ``nth``) with its ``token``.

    The ids are the model's, but a character that joins no longer piece is given as -1 less its code
    point; ``spell_characters`` turns it into ids.  A row without a token has no ids; it brings ``head``
    along, and ``copies`` says how often it came.  The result is partitioned by ``row``.  An edge is one
    number, so that the many edges take little room: from the highest bits on its place in the order
    of merges, start, length and piece id.  Single characters need no edges.
    """
    if max(*pieces.ids, *pieces.order) >= 1 << 17:
        raise ValueError("the vocabulary is too large for the packed edges")
    longer = [p for p in zip(pieces.text, pieces.ids, pieces.order, strict=True) if len(p[0]) > 1]
    vocabulary = tokens.sparkSession.createDataFrame(longer, "piece string, id int, merge int")
    longest = max(map(len, pieces.text))
    # Each token also keeps its first character, which brings the token along where no edge is found.
    starts = tokens.repartition(partitions, "row").select("*", F.explode_outer(F.sequence(F.lit(0), F.length("token") - F.when(F.length("token") > 1, 2).otherwise(1))).alias("start"))
    sizes = F.sequence(F.when(F.col("start") == 0, 1).otherwise(2), F.least(F.lit(longest), F.length("token") - F.col("start")))
    parts = starts.select("*", F.explode_outer(F.when(F.col("start").isNotNull(), sizes)).alias("size"))
    edges = parts.withColumn("piece", F.expr("substring(token, start + 1, size)")).join(F.broadcast(vocabulary), "piece", "left").where("id is not null or size = 1 or token is null")
    packed = F.expr("shiftleft(cast(merge as bigint), 46) + shiftleft(cast(start as bigint), 22) + shiftleft(cast(size as bigint), 17) + id")
    lattice = edges.select("row", "nth", "head", F.when(F.col("size") == 1, F.col("token")).alias("token"), packed.alias("edge")).groupBy("row", "nth").agg(
        F.first("head", ignorenulls=True).alias("head"), F.count("head").alias("copies"), F.max("token").alias("token"), F.sort_array(F.collect_set("edge")).alias("edges")
    )

    start = lambda e: F.shiftright(e, 22).bitwiseAND(F.lit((1 << 24) - 1)).cast("int")
    size = lambda e: F.shiftright(e, 17).bitwiseAND(F.lit(31)).cast("int")

    def apply(cuts: Column, e: Column) -> Column:
        at = F.array_position(cuts, start(e)).cast("int")
        joins = (at > 0) & (F.get(cuts, at + 1) == start(e) + size(e))
        return F.when(F.coalesce(joins, F.lit(False)), F.array_remove(cuts, F.get(cuts, at))).otherwise(cuts)

    cut = lattice.withColumn("cuts", F.aggregate("edges", F.sequence(F.lit(0), F.length("token")), apply))
    between = F.size("cuts") - 1
    spans = F.zip_with(F.slice("cuts", 1, between), F.slice("cuts", 2, between), lambda a, b: F.shiftleft(a.cast("bigint"), 5) + b - a)

    def path(own: Column) -> Column:
        joined = F.filter("edges", lambda e: F.array_contains(own, F.shiftright(e, 17).bitwiseAND(F.lit((1 << 29) - 1))))
        single = F.filter(own, lambda s: s.bitwiseAND(F.lit(31)) == 1)
        return F.concat(F.transform(joined, lambda e: e.bitwiseAND(F.lit((1 << 46) - 1))), F.transform(single, lambda s: F.shiftleft(s, 17)))

    in_order = F.sort_array(F.get(F.transform(F.array(spans), path), F.lit(0)))  # the spans are worked out once, not for each edge
    character = lambda e: -1 - F.ascii(F.substring(F.col("token"), start(e) + 1, F.lit(1)))
    ids = F.transform(in_order, lambda e: F.when(size(e) == 1, character(e)).otherwise(e.bitwiseAND(F.lit((1 << 17) - 1)).cast("int")))
    return cut.select("row", "nth", "head", "copies", "token", ids.alias("ids"))


def spell_characters(ids: list[int], characters: dict[str, int], byte_ids: list[int]) -> list[int]:
    """Replace the characters among the ids by their pieces, or by their bytes where they are no piece."""
    if min(ids) >= 0:
        return ids
    out = []
    for i in ids:
        if i >= 0:
            out.append(i)
        elif (own := characters.get(chr(-1 - i))) is not None:
            out.append(own)
        else:
            out += [byte_ids[b] for b in chr(-1 - i).encode()]
    return out


def encode(docs: DataFrame, pieces: Pieces, text: str = "text", key: str = "doc_id") -> DataFrame:
    """``key``, ``ids`` and ``text_hash`` (xxhash64) of every whole text.

    A null text counts as empty and has no ids.  Rows that repeat a key are each encoded.
    """
    spark, pattern = docs.sparkSession, pieces.pattern
    least = int(spark.conf.get("spark.sql.shuffle.partitions"))
    counted = stored(frequent_pre_tokens(docs, pattern, text), "frequent-pre-tokens")
    total = counted.where("token = ''").agg(F.sum("uses")).first()[0] or 0
    top = counted.where("token != ''").orderBy(F.desc("uses"), "token").limit(COMMON_PRE_TOKENS)
    frequent = encode_pre_tokens(top.select(F.xxhash64("token").alias("row"), F.lit(0).alias("nth"), "token", F.lit(None).cast("string").alias("head")), pieces, least).select("token", "ids").toArrow()
    width = np.dtype("<u2" if max(*pieces.ids, *pieces.byte_ids) < (1 << 16) - 1 else "<u4")
    mark = np.array(np.iinfo(width).max, width).tobytes()
    characters, byte_ids = {p: i for p, i in zip(pieces.text, pieces.ids, strict=True) if len(p) == 1}, pieces.byte_ids
    common = spark.sparkContext.broadcast({t: np.array(spell_characters(x, characters, byte_ids), width).tobytes() for t, x in zip(frequent["token"].to_pylist(), frequent["ids"].to_pylist(), strict=True)})

    def splitter() -> Callable[[str], tuple[bytes, list[str]]]:
        """A function that gives the packed ids of a text, with ``mark`` for each pre-token that isn't common, and these pre-tokens."""
        find, known, ids, others = re.compile(pattern).findall, common.value, {}, {}

        def split(x: str) -> tuple[bytes, list[str]]:
            if len(ids) > FLUSH_AT:
                ids.clear()
                others.clear()
            own = words(x)
            for w in set(own).difference(ids):
                found = find(" " + w)
                ids[w] = b"".join([known.get(t, mark) for t in found])
                if rest := [t for t in found if t not in known]:
                    others[w] = rest
            return b"".join([ids[w] for w in own]), [t for w in own if w in others for t in others[w]]

        return split

    def look_up(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """For each text one row with its packed ids and the numbers of the pre-tokens that are missing there; then a row for each different one of these."""
        split = splitter()
        for batch in small_batches(batches, BATCH_ROWS):
            at, nth, token, known, gaps = [], [], [], [], []
            for i, x in enumerate(texts(batch.column(3))):
                packed, others = split(x)
                number = {t: k for k, t in enumerate(dict.fromkeys(others))}
                more = [None] * len(number)
                at += [i] * (1 + len(number))
                nth += (-1, *number.values())
                token += (None, *number)
                known += (zlib.compress(packed, 1), *more)
                gaps += (np.array([number[t] for t in others], "<i4").tobytes(), *more)
            head = pa.array(np.array(nth) < 0)
            at = pa.array(at, pa.int64())
            own = pc.if_else(head, at, None)
            columns = [batch.column(1).take(own), batch.column(2).take(own), pa.array(known, pa.binary()), pa.array(gaps, pa.binary())]
            heads = pa.StructArray.from_arrays(columns, names=["key", "text_hash", "known", "gaps"], mask=pc.invert(head))
            yield pa.RecordBatch.from_arrays([batch.column(0).take(at), pa.array(nth, pa.int32()), pa.array(token, pa.string()), heads], names=["row", "nth", "token", "head"])

    def put_together(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in small_batches(batches, BATCH_ROWS):
            out = []
            for own, gaps, rest in zip(*(batch.column(i).to_pylist() for i in (3, 4, 5)), strict=True):
                own = np.frombuffer(zlib.decompress(own), width)
                if gaps:
                    by_number = {w["nth"]: spell_characters(w["ids"], characters, byte_ids) for w in rest}
                    parts = [by_number[n] for n in np.frombuffer(gaps, "<i4").tolist()]
                    missing = own == np.iinfo(width).max
                    sizes = np.ones(len(own), np.int64)
                    sizes[missing] = [len(p) for p in parts]
                    own = np.repeat(own, sizes)
                    own[np.repeat(missing, sizes)] = [i for p in parts for i in p]
                out.append(own.astype("<i4"))
            made = pa.RecordBatch.from_arrays([*batch.columns[1:3], pa.array(out, pa.list_(pa.int32()))], names=[key, "text_hash", "ids"])
            copies = batch.column(0).to_numpy()
            yield made if (copies == 1).all() else made.take(pa.array(np.repeat(np.arange(len(copies)), copies)))

    whole = F.coalesce(F.col(text), F.lit(""))
    own_key = T.StructField("key", docs.schema[key].dataType)
    source = docs.select(F.xxhash64(F.col(key), whole).alias("row"), F.col(key).alias("key"), F.xxhash64(whole).alias("text_hash"), F.col(text).alias("text"))
    head = T.StructType([own_key, T.StructField("text_hash", T.LongType()), T.StructField("known", T.BinaryType()), T.StructField("gaps", T.BinaryType())])
    schema = T.StructType([T.StructField("row", T.LongType()), T.StructField("nth", T.IntegerType()), T.StructField("token", T.StringType()), T.StructField("head", head)])
    parts = encode_pre_tokens(source.mapInArrow(look_up, schema), pieces, max(least, total // TASK_PRE_TOKENS))
    rest = F.when(F.col("nth") >= 0, F.struct("nth", "ids"))
    found = parts.groupBy("row").agg(F.first("head", ignorenulls=True).alias("head"), F.max("copies").alias("copies"), F.collect_list(rest).alias("rest"))
    return found.select("copies", "head.*", "rest").mapInArrow(put_together, T.StructType([T.StructField(key, own_key.dataType), T.StructField("text_hash", T.LongType()), T.StructField("ids", T.ArrayType(T.IntegerType()))]))


def decode(encoded: DataFrame, pieces: Pieces, ids: str = "ids", name: str = "decoded") -> DataFrame:
    """Add the text that the ids stand for; a null list gives a null."""
    spark: SparkSession = encoded.sparkSession
    table = spark.sparkContext.broadcast(pieces.table)
    keep = encoded.columns

    def join(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        known = pa.array([table.value.get(i) for i in range(max(table.value) + 1)], pa.large_binary())
        for batch in small_batches(batches, BATCH_ROWS):
            lists = batch.column(keep.index(ids))
            sizes = pc.fill_null(pc.list_value_length(lists), 0).to_numpy(zero_copy_only=False)
            parts = known.take(lists.flatten())  # the bytes of all pieces, one after another
            starts = np.append(0, np.cumsum(pc.binary_length(parts).to_numpy(zero_copy_only=False)))
            ends = starts[np.append(0, np.cumsum(sizes))]
            data = memoryview(parts.buffers()[2] or b"")
            out = [str(data[a:b], "utf-8", "replace")[1:] if valid else None for a, b, valid in zip(ends[:-1].tolist(), ends[1:].tolist(), lists.is_valid().to_pylist(), strict=True)]
            yield pa.RecordBatch.from_arrays([*batch.columns, pa.array(out, pa.string())], names=[*keep, name])

    return encoded.mapInArrow(join, T.StructType([*encoded.schema, T.StructField(name, T.StringType())]))
