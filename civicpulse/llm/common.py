"""Small helpers shared by the corpus operators."""

from __future__ import annotations

from collections.abc import Callable, Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from civicpulse.sources import store

PIECE_CHARS = 1 << 20
MARKS = 1 << 27


def read(spark: SparkSession, base_dir: str, table: str) -> DataFrame:
    return spark.read.parquet(f"{base_dir.rstrip('/')}/{table}.parquet")


def stored(df: DataFrame, label: str) -> DataFrame:
    """Write ``df`` under the shared checkpoint folder and return the written table.

    This cuts the lineage: a lost executor costs a new read of the files, not a new computation.
    """
    path = f"{store.fresh_root(df.sparkSession, label)}/table"
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def marked_by(keys: DataFrame, name: str) -> Callable[[Column], Column]:
    """A test for values that may be among the column ``name`` of ``keys``: true for all that are, and for few others.

    The keys' hashes are marked in a bitmap of ``MARKS`` bits, which goes to every task.  With more keys than
    bits it only rules out less.
    """
    place = lambda c: F.pmod(F.xxhash64(c), F.lit(MARKS))
    parts = keys.groupBy(F.shiftright(place(name), 15).alias("part")).agg(F.bitmap_construct_agg(place(name).bitwiseAND(32767)).alias("bits")).collect()
    marks = np.zeros((MARKS >> 15, 4096), np.uint8)
    for r in parts:
        marks[r.part] = np.frombuffer(r.bits, np.uint8)
    shared = keys.sparkSession.sparkContext.broadcast(marks.ravel())

    @F.arrow_udf("boolean")
    def marked(at: pa.Array) -> pa.Array:
        at = at.to_numpy()
        return pa.array((shared.value[at >> 3] >> (at & 7).astype(np.uint8)) & 1 == 1)

    return lambda c: marked(place(c))


def row_numbers() -> Iterator[int]:
    """Ids for the rows of the running task, unique over all tasks and alike when a task is run again."""
    base = TaskContext.get().partitionId() << 40
    while True:
        yield base
        base += 1


def small_batches(batches: Iterable[pa.RecordBatch], rows: int = 1000) -> Iterator[pa.RecordBatch]:
    """The same rows in smaller batches, so that less is held at once besides the data that came from Spark."""
    for batch in batches:
        for at in range(0, batch.num_rows, rows):
            yield batch.slice(at, rows)
        pa.default_memory_pool().release_unused()


def texts(column: pa.ChunkedArray | pa.Array) -> list[str]:
    """The column's strings; a null counts as an empty text."""
    return [t or "" for t in column.to_pylist()]


def code_point_chunks(rows: Iterable[str]) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray]]:
    """Code points of many texts in arrays of bounded size: (row of each piece, piece starts, codes).

    Two zero codes follow each piece, so that n-grams of up to three characters which start inside
    a piece never reach the next one.  Texts of over ``PIECE_CHARS`` characters take several pieces.
    """
    owner: list[int] = []
    pieces: list[str] = []
    size = 0
    for i, text in enumerate(rows):
        for at in range(0, max(len(text), 1), PIECE_CHARS):
            piece = text[at : at + PIECE_CHARS]
            owner.append(i)
            pieces.append(piece)
            size += len(piece) + 2
            if size >= PIECE_CHARS:
                yield _joined(owner, pieces)
                owner, pieces, size = [], [], 0
    if pieces:
        yield _joined(owner, pieces)


def _joined(owner: list[int], pieces: list[str]) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    codes = np.frombuffer(("\0\0".join(pieces) + "\0\0").encode("utf-32-le", "surrogatepass"), np.uint32)
    lengths = np.fromiter((len(p) + 2 for p in pieces), np.int64, len(pieces))
    return np.array(owner), np.cumsum(lengths) - lengths, codes


def hashed_grams(codes: np.ndarray, starts: np.ndarray, n: int, buckets: int) -> np.ndarray:
    """Bucket of the character n-gram that starts at each code; ``buckets`` where a separator starts one.

    ``buckets`` is a power of two.
    """
    h = codes * np.uint32(2654435761)
    for k in range(1, n):
        h[:-k] = (h[:-k] ^ codes[k:]) * np.uint32(2246822519)
        h[-k:] = 0
    h ^= h >> np.uint32(15)
    h *= np.uint32(3266489917)
    h >>= np.uint32(32 - (buckets.bit_length() - 1))
    out = h.astype(np.int32)
    ends = np.append(starts[1:], len(codes))
    out[ends - 1] = buckets
    out[ends - 2] = buckets
    return out
