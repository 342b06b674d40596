"""Token-id files in ORC.

Texts are dealt out by ranges of the document id, encoded and written as ORC.  ORC stores the ids
with its integer run-length encoding in stripes that tasks read in parallel; row indexes and a
Bloom filter on the document id let a reader skip the stripes that can't hold a wanted document.
"""

from __future__ import annotations

import os
import re
import zlib
from array import array
from collections.abc import Iterator
from functools import lru_cache
from string import ascii_letters

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from civicpulse.llm.common import texts

CACHED_WORDS = 400_000
BATCH_IDS = 1 << 22
PLAIN = re.compile("[A-Za-z]+").fullmatch


@lru_cache(maxsize=1)
def _encoder(tokenizer: str):
    """The tokenizer, its bare model for plain words (or None) and its cache of words, kept from task to task in one Python worker."""
    os.environ["TOKENIZERS_PARALLELISM"] = "false"
    from tokenizers import Tokenizer

    model = Tokenizer.from_str(tokenizer)
    clean, split = model.normalizer, model.pre_tokenizer
    parts = lambda w: [t for t, _ in split.pre_tokenize_str(clean.normalize_str(w))]
    letters = (ascii_letters, *ascii_letters)
    added = [t.content for t in model.get_added_tokens_decoder().values()]
    whole = clean is not None and split is not None and not any(map(PLAIN, added)) and all(parts(w) == [w.lower()] for w in letters)
    return model, Tokenizer(model.model) if whole else None, {"": b""}


def encode_texts(tokenizer: str, rows: list[str]) -> Iterator[bytes]:
    """Ids of each text as unsigned 32-bit integers.

    The tokenizer must drop white space and let no token reach over it; then a text's ids are
    those of its words, and each word needs encoding only once.  Words of ASCII letters go straight
    to the model where the tokenizer's rules only write these letters in lower case.
    """
    model, bare, cache = _encoder(tokenizer)
    for start in range(0, len(rows), 500):
        part = [x.replace("\n", " ").replace("\t", " ").split(" ") for x in rows[start : start + 500]]
        if len(cache) > CACHED_WORDS:
            for w in list(cache)[CACHED_WORDS // 2 :]:  # common words came first
                del cache[w]
        new = set().union(*part).difference(cache)
        plain = set(filter(PLAIN, new)) if bare else set()
        for encoder, group, form in ((bare, list(plain), str.lower), (model, list(new - plain), str)):
            for at in range(0, len(group), 20_000):
                some = group[at : at + 20_000]
                for w, e in zip(some, encoder.encode_batch_fast(list(map(form, some)), add_special_tokens=False), strict=True):
                    cache[w] = array("I", e.ids).tobytes()
        for words in part:
            yield b"".join(map(cache.__getitem__, words))


def write_token_files(docs: DataFrame, path: str, tokenizer: str, end_id: int, text: str = "text", key: str = "doc_id") -> None:
    """Encode every whole text, append ``end_id`` and write the ids in ascending order of ``key``.

    ``tokenizer`` is the content of the tokenizer's JSON file.  A null text is written as an empty
    one, and null keys come first.  Rows that repeat a key are ordered by their text.  Each row
    holds the key, its file part, the number of ids before it in that part, ``n_tokens`` and
    ``tokens``.
    """
    spark = docs.sparkSession
    shared = spark.sparkContext.broadcast(tokenizer)
    end = np.array([end_id], "<u4").tobytes()
    schema = T.StructType([T.StructField(key, docs.schema[key].dataType), T.StructField("part", T.IntegerType()), T.StructField("before", T.LongType()), T.StructField("n_tokens", T.LongType()), T.StructField("tokens", T.ArrayType(T.IntegerType()))])

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        part, before = TaskContext.get().partitionId(), 0

        def block(keys: pa.Array, ids: list[bytes]) -> pa.RecordBatch:
            nonlocal before
            sizes = np.array([len(x) // 4 for x in ids], np.int64)
            ends = np.append(0, np.cumsum(sizes))
            tokens = pa.ListArray.from_arrays(pa.array(ends, pa.int32()), pa.array(np.frombuffer(b"".join(ids), "<i4")))
            made = pa.RecordBatch.from_arrays([keys, pa.array([part] * len(ids), pa.int32()), pa.array(before + ends[:-1]), pa.array(sizes), tokens], names=schema.names)
            before += int(ends[-1])
            return made

        for batch in batches:
            ids, size, start = [], 0, 0
            for i, x in enumerate(encode_texts(shared.value, texts(batch.column(1)))):
                ids.append(x + end)
                size += len(x) // 4 + 1
                if size >= BATCH_IDS:
                    yield block(batch.column(0).slice(start, i + 1 - start), ids)
                    ids, size, start = [], 0, i + 1
            if ids:
                yield block(batch.column(0).slice(start), ids)

    (
        docs.select(F.col(key), F.coalesce(F.col(text), F.lit("")).alias("_text"))
        .repartitionByRange(F.col(key).asc_nulls_first()).sortWithinPartitions(F.col(key).asc_nulls_first(), "_text")
        .mapInArrow(encode, schema)
        .write.option("orc.compress", "ZSTD").option("orc.create.index", "true").option("orc.bloom.filter.columns", key)
        .orc(path)
    )


def read_token_files(spark: SparkSession, path: str) -> DataFrame:
    """The written rows with ``start``, the number of ids in all files before the row's own.

    Only the sums of the file parts are added up one after another; these are as many as files,
    few enough to send to every task, so the ids themselves never travel.
    """
    files = spark.read.orc(path)
    sums = files.groupBy("part").agg(F.sum("n_tokens").alias("own"))
    ahead = sums.select("part", (F.sum("own").over(Window.orderBy("part")) - F.col("own")).alias("ahead"))
    return files.join(F.broadcast(ahead), "part").withColumn("start", F.col("ahead") + F.col("before")).drop("part", "ahead", "before")


def with_checksum(rows: DataFrame, tokens: str = "tokens", name: str = "ids_crc32") -> DataFrame:
    """Replace the ids of each row by the CRC-32 of their little-endian 32-bit form."""
    keep = [c for c in rows.columns if c != tokens]
    schema = T.StructType([rows.schema[c] for c in keep] + [T.StructField(name, T.LongType())])

    def crc(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            ids = batch.column(len(keep))
            values, ends = ids.values.to_numpy(zero_copy_only=False).astype("<i4", copy=False), ids.offsets.to_numpy()
            sums = [zlib.crc32(values[a:b].tobytes()) for a, b in zip(ends[:-1], ends[1:], strict=True)]
            yield pa.RecordBatch.from_arrays([*batch.columns[: len(keep)], pa.array(sums, pa.int64())], names=schema.names)

    return rows.select(*keep, tokens).mapInArrow(crc, schema)
