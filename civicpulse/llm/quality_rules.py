"""Quality rules: plain text statistics, and a classifier learned from labelled documents.

The classifier is a logistic regression over hashed character and word n-grams.  A document's
features are the shares of its n-grams that fall into each bucket, so its score is a mean of
bucket weights, which numpy looks up for a whole Arrow batch.  Platt scaling on labelled rows that
the weights haven't seen turns scores into probabilities, which are held against a fixed threshold.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from civicpulse.llm.common import code_point_chunks, hashed_grams, texts
from civicpulse.llm.word_hashes import SPACES, byte_values, runs, word_hashes

SYMBOLS = b"#*$%&|<>"
WINDOW = 5
MIN_WORDS = 10
MAX_REPEAT_PERCENT = 20
CHAR_GRAMS = (1, 2, 3)
WORD_GRAMS = (1, 2)
BUCKETS = 1 << 14
TRAIN_ROWS = 4000
THRESHOLD = 0.5
STEPS = 80
_NOT_COUNTED = SPACES + bytes(range(0x80, 0xC0))  # white space, and all but the first byte of a character


def repeated_words(windows: np.ndarray) -> int:
    """Words inside windows that occur twice or more; ``windows`` has one hash for each place."""
    order = np.argsort(windows, kind="stable")
    same = windows[order][1:] == windows[order][:-1]
    if not same.any():
        return 0
    at = order[np.append(same, False) | np.append(False, same)]
    change = np.zeros(len(windows) + WINDOW, np.int64)
    change[at] += 1
    change[at + WINDOW] -= 1
    return int((np.cumsum(change) > 0).sum())


def repeated_lines(text: str) -> int:
    """Lines with a word that equal an earlier line."""
    lines = [x for x in text.split("\n") if x.strip(" \t\v\f\r")]
    return len(lines) - len(set(lines))


def _grams(column: pa.Array) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
    """(0 for characters or 1 for words, row of each n-gram, bucket of each n-gram) for parts of a column."""
    for owner, starts, codes in code_point_chunks(texts(column)):
        rows = np.repeat(owner, np.diff(np.append(starts, len(codes))))
        for n in CHAR_GRAMS:
            h = hashed_grams(codes, starts, n, BUCKETS)
            inside = h < BUCKETS
            yield 0, rows[inside], h[inside]
    for first, bounds, hashes in word_hashes(column, byte_values(lower=False)):
        rows = np.repeat(np.arange(first, first + len(bounds) - 1), np.diff(bounds))
        for n in WORD_GRAMS:
            h = (runs(hashes, n) >> np.uint64(50)).astype(np.int64)
            own = rows[: len(h)] == rows[n - 1 :]
            yield 1, rows[: len(h)][own], BUCKETS + h[own]


@dataclass
class QualityModel:
    """``weights`` of the character buckets, then of the word buckets; ``slope`` and ``offset`` calibrate."""

    weights: np.ndarray
    slope: float
    offset: float

    def probability(self, column: pa.Array) -> np.ndarray:
        """Probability that each text is of good quality."""
        sums, counts = np.zeros((2, len(column))), np.zeros((2, len(column)))
        for family, rows, buckets in _grams(column):
            sums[family] += np.bincount(rows, self.weights[buckets], len(column))
            counts[family] += np.bincount(rows, minlength=len(column))
        score = (sums / np.maximum(counts, 1)).sum(axis=0)
        return 1 / (1 + np.exp(-np.clip(self.slope * score + self.offset, -50, 50)))


def labelled_sample(docs: DataFrame, labels: DataFrame, rows: int, text: str, key: str, label: str) -> DataFrame:
    """At most ``rows`` labelled texts, chosen by a hash of the key; the labels' size sets no limit."""
    chosen = labels.where(F.col(key).isNotNull() & F.col(label).isNotNull()).select(F.col(key).alias("key"), F.col(label).cast("double").alias("label"))
    chosen = chosen.orderBy(F.xxhash64("key"), "key", "label").limit(rows).groupBy("key").agg(F.avg("label").alias("label"))
    return docs.select(F.col(key).alias("key"), F.col(text).alias("text")).where("text is not null").join(F.broadcast(chosen), "key").select("key", "label", "text")


def train(docs: DataFrame, labels: DataFrame, rows: int = TRAIN_ROWS, text: str = "text", key: str = "doc_id", label: str = "quality") -> QualityModel | None:
    """Learn from at most ``rows`` labelled documents; None if the labels don't hold both classes.

    A key labelled twice counts with its mean label.  One row in five only serves calibration.
    """

    def features(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            n, width = batch.num_rows, 2 * BUCKETS
            found = [(rows * width + buckets, family) for family, rows, buckets in _grams(batch.column(1))]
            totals = [np.bincount(np.concatenate([x // width for x, f in found if f == family] or [np.zeros(0, np.int64)]), minlength=n) for family in (0, 1)]
            cells, counts = np.unique(np.concatenate([x for x, _ in found]), return_counts=True)
            row, bucket = cells // width, cells % width
            share = counts / np.where(bucket < BUCKETS, totals[0][row], totals[1][row])
            ends = np.searchsorted(row, np.arange(n + 1)).astype(np.int32)
            lists = [pa.ListArray.from_arrays(pa.array(ends), pa.array(x)) for x in (bucket.astype(np.int32), share.astype(np.float32))]
            yield pa.record_batch([batch.column(0), *lists], names=["label", "buckets", "shares"])

    got = labelled_sample(docs, labels, rows, text, key, label).orderBy("key").select("label", "text").mapInArrow(features, "label double, buckets array<int>, shares array<float>").toArrow().combine_chunks()
    y = got["label"].to_numpy()
    if not len(y) or y.min() >= 0.5 or y.max() < 0.5:
        return None
    sizes = np.concatenate([np.diff(c.offsets.to_numpy()) for c in got["buckets"].chunks])
    row = np.repeat(np.arange(len(y)), sizes)
    bucket = np.concatenate([c.flatten().to_numpy() for c in got["buckets"].chunks])
    share = np.concatenate([c.flatten().to_numpy() for c in got["shares"].chunks]).astype(np.float64)
    return fit(y, row, bucket, share)


def fit(y: np.ndarray, row: np.ndarray, bucket: np.ndarray, share: np.ndarray) -> QualityModel:
    """Logistic regression on the sparse matrix (``row``, ``bucket``, ``share``), then calibration."""
    held = np.arange(len(y)) % 5 == 4
    if len(set(y[held] >= 0.5)) < 2 or len(set(y[~held] >= 0.5)) < 2:
        held[:] = False
    scale = 1 / np.sqrt(np.bincount(bucket, share**2, 2 * BUCKETS) / len(y) + 1e-7)
    x = share * scale[bucket]
    x /= np.sqrt(np.bincount(row, x**2, len(y)).mean())
    balance = np.where(y >= 0.5, 0.5 / (y[~held] >= 0.5).mean(), 0.5 / (y[~held] < 0.5).mean()) * ~held / max(1, (~held).sum())
    w, before, offset, offset_before = np.zeros(2 * BUCKETS), np.zeros(2 * BUCKETS), 0.0, 0.0
    for step in range(STEPS):
        push = step / (step + 3)
        v, b = w + push * (w - before), offset + push * (offset - offset_before)
        error = (1 / (1 + np.exp(-(np.bincount(row, x * v[bucket], len(y)) + b))) - y) * balance
        before, offset_before = w, offset
        w = v - 2 * (np.bincount(bucket, x * error[row], 2 * BUCKETS) + 1e-4 * v)
        offset = b - 2 * error.sum()
    score = np.bincount(row, x * w[bucket], len(y))
    own = held if held.any() else ~held
    slope, shift = _platt(score[own], y[own])
    norm = np.divide(x, share, out=np.zeros_like(x), where=share > 0)
    weights = np.zeros(2 * BUCKETS)
    weights[bucket] = w[bucket] * norm
    return QualityModel(weights, slope, shift)


def _platt(score: np.ndarray, y: np.ndarray) -> tuple[float, float]:
    """Slope and offset of a logistic curve through the labels, by damped Newton steps."""
    good = (y >= 0.5).sum()
    target = np.where(y >= 0.5, (good + 1) / (good + 2), 1 / (len(y) - good + 2))
    at, x = np.array([1.0, 0.0]), np.stack([score, np.ones(len(score))])
    for _ in range(50):
        p = 1 / (1 + np.exp(-np.clip(at @ x, -50, 50)))
        at = at - np.linalg.solve((x * p * (1 - p)) @ x.T + 1e-3 * np.eye(2), x @ (p - target) + 1e-3 * (at - [1, 0]))
    return float(at[0]), float(at[1])


def apply_rules(docs: DataFrame, model: QualityModel | None, threshold: float = THRESHOLD, text: str = "text", key: str = "doc_id") -> DataFrame:
    """Statistics, ``probability`` and ``kept`` for every row.

    Words are runs of characters other than white space.  A text fails the plain rules
    (``base_failed``) with fewer than ``MIN_WORDS`` words, or if more than ``MAX_REPEAT_PERCENT``
    % of them stand in windows of five words that occur twice or more.  Others are kept if the
    model gives them at least the threshold.  Without a model the probability is null and all
    others are kept.  A null text counts as empty.
    """
    shared = docs.sparkSession.sparkContext.broadcast(model)
    counts = ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words")
    schema = T.StructType([T.StructField(key, docs.schema[key].dataType), *(T.StructField(c, T.LongType()) for c in counts), T.StructField("base_failed", T.BooleanType()), T.StructField("probability", T.DoubleType()), T.StructField("kept", T.BooleanType())])

    def judge(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            column, n = batch.column(1), batch.num_rows
            words, repeats = np.zeros(n, np.int64), np.zeros(n, np.int64)
            for first, bounds, hashes in word_hashes(column, byte_values(lower=False)):
                words[first : first + len(bounds) - 1] = np.diff(bounds)
                windows = runs(hashes, WINDOW)
                for i, (a, b) in enumerate(zip(bounds[:-1].tolist(), bounds[1:].tolist(), strict=True), first):
                    if b - a > WINDOW:
                        repeats[i] = repeated_words(windows[a : b - WINDOW + 1])
            chars, symbols, lines = np.zeros(n, np.int64), np.zeros(n, np.int64), np.zeros(n, np.int64)
            for i, x in enumerate(texts(column)):
                raw = x.encode("utf-8", "surrogatepass")
                chars[i] = len(raw.translate(None, _NOT_COUNTED))
                symbols[i] = len(raw) - len(raw.translate(None, SYMBOLS))
                lines[i] = repeated_lines(x)
            failed = (words < MIN_WORDS) | (100 * repeats > MAX_REPEAT_PERCENT * words)
            good = shared.value.probability(column) if shared.value else None
            kept = ~failed if good is None else ~failed & (good >= threshold)
            yield pa.RecordBatch.from_arrays([batch.column(0), *map(pa.array, (words, chars, symbols, lines, repeats, failed)), pa.nulls(n, pa.float64()) if good is None else pa.array(good), pa.array(kept)], names=schema.names)

    return docs.select(F.col(key), F.col(text).alias("_text")).mapInArrow(judge, schema)
