"""Token counts from pre-token frequencies.

A piece of a SentencePiece model never reaches over certain places in a text, such as the end of
a word.  So the tokens of a text are those of its pre-tokens, and a pre-token needs splitting into
pieces only once for the whole corpus:

1. count the distinct pre-tokens of the corpus, and the pieces of each;
2. join these counts to the pre-token frequencies of each document, and sum.

No token ids are made.  The most frequent pre-tokens, a fixed number, are looked up inside the
tasks that read the texts, so that they neither travel nor gather in one task.
"""

from __future__ import annotations

import re
from collections import Counter
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from civicpulse.llm.common import row_numbers, stored, texts

COMMON_PRE_TOKENS = 1 << 17
COMMON_LENGTH = 64
FLUSH_AT = 400_000

#: Spaces with the letters, or with the other characters, that follow them; or spaces at the end.
FINE = r" *(?:[^\W\d_²]+|(?:(?! )[\W\d_²])+)| +"
#: Spaces with all that follows up to the next space.
COARSE = r" *[^ ]+| +"


def pre_token_pattern(pieces: list[str]) -> str:
    """The finest pattern whose matches no piece of the vocabulary reaches over."""
    for pattern in (FINE, COARSE):
        if all(re.fullmatch(pattern, p) for p in pieces):
            return pattern
    raise ValueError("the vocabulary has pieces that reach over the end of a word")


def _vocabulary(model: bytes) -> list[str]:
    from sentencepiece import SentencePieceProcessor

    sp = SentencePieceProcessor(model_proto=model)
    special = lambda i: sp.is_control(i) or sp.is_unknown(i) or sp.is_byte(i)
    return [sp.id_to_piece(i).replace("▁", " ") for i in range(sp.get_piece_size()) if not special(i)]


def _common(table: DataFrame) -> DataFrame:
    """The most used pre-tokens, at most ``COMMON_PRE_TOKENS``, cut where a histogram of their uses allows it."""
    short = table.where(F.length("token") <= COMMON_LENGTH).withColumn("level", F.floor(8 * F.log2("uses")).cast("int"))
    level, left = 1 << 10, COMMON_PRE_TOKENS
    for r in sorted(short.groupBy("level").count().collect(), reverse=True):
        left -= r["count"]
        if left < 0:
            break
        level = r["level"]
    return short.where(F.col("level") >= level)


def count_tokens(docs: DataFrame, model: bytes, text: str = "text", key: str = "doc_id") -> DataFrame:
    """``key``, ``n_bytes`` and ``n_tokens`` of every row, as the SentencePiece model splits its whole text.

    ``model`` is the content of the model file; a line feed must be none of its pieces.  A null
    text counts as empty, with no tokens.  Rows that repeat a key are counted each for itself.
    """
    pieces = _vocabulary(model)
    if any("\n" in p for p in pieces):
        raise ValueError("the vocabulary has pieces with a line feed")
    pattern = pre_token_pattern(pieces)
    sc = docs.sparkSession.sparkContext
    source = docs.select(F.col(key).alias("key"), F.col(text).alias("text"))

    def distinct(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        find, seen = re.compile(pattern).findall, Counter()
        for batch in batches:
            for x in texts(batch.column(0)):
                seen.update(find(" " + x.replace("▁", " ")) if x else ())
                if len(seen) > FLUSH_AT:
                    yield pa.record_batch([pa.array(seen.keys(), pa.string()), pa.array(seen.values(), pa.int64())], names=["token", "uses"])
                    seen.clear()
        yield pa.record_batch([pa.array(seen.keys(), pa.string()), pa.array(seen.values(), pa.int64())], names=["token", "uses"])

    def split(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        from sentencepiece import SentencePieceProcessor

        sp = SentencePieceProcessor(model_proto=model)
        before = len(sp.encode("\n"))  # what the model puts before a text, and the line feed
        for batch in batches:
            for part in (batch.slice(i, 2000) for i in range(0, batch.num_rows, 2000)):
                ids = sp.encode(["\n" + x for x in part.column(0).to_pylist()], num_threads=1)
                yield pa.record_batch([*part.columns, pa.array([len(x) - before for x in ids], pa.int64())], names=["token", "uses", "pieces"])

    table = stored(
        source.select("text").mapInArrow(distinct, "token string, uses bigint").groupBy("token").agg(F.sum("uses").alias("uses"))
        .mapInArrow(split, "token string, uses bigint, pieces bigint"),
        "pre-tokens",
    )
    common = sc.broadcast({r["token"]: r["pieces"] for r in _common(table).select("token", "pieces").collect()})
    schema = T.StructType([T.StructField("row", T.LongType()), T.StructField("key", docs.schema[key].dataType), T.StructField("n_bytes", T.LongType()), T.StructField("token", T.StringType()), T.StructField("n", T.LongType())])

    def frequencies(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """For each text one row with the sum over its common pre-tokens, then one for each other pre-token."""
        find, known, ids = re.compile(pattern).findall, common.value, row_numbers()
        for batch in batches:
            row, at, size, token, n = [], [], [], [], []
            for i, x in enumerate(texts(batch.column(1))):
                rest, total, me = Counter(), 0, next(ids)
                for t, k in Counter(find(" " + x.replace("▁", " ")) if x else ()).items():
                    if (p := known.get(t)) is None:
                        rest[t] = k
                    else:
                        total += p * k
                row += [me] * (1 + len(rest))
                at += [i] + [None] * len(rest)
                size += [len(x.encode())] + [None] * len(rest)
                token += [f"# {me}", *rest]  # no pre-token has a space inside
                n += [total, *rest.values()]
            yield pa.RecordBatch.from_arrays([pa.array(row, pa.int64()), batch.column(0).take(pa.array(at, pa.int64())), pa.array(size, pa.int64()), pa.array(token, pa.string()), pa.array(n, pa.int64())], names=schema.names)

    return (
        source.mapInArrow(frequencies, schema).join(table.select("token", "pieces"), "token", "left")
        .groupBy("row").agg(F.max("key").alias(key), F.max("n_bytes").alias("n_bytes"), F.sum(F.col("n") * F.coalesce("pieces", F.lit(1))).alias("n_tokens"))
        .drop("row")
    )
