"""Language identification by multinomial naive Bayes over hashed character n-grams.

Training counts the hashed 1-, 2- and 3-grams of every labelled text, per language, inside the
tasks and sums them in Spark.  The model is a matrix of log-probabilities with one row for each
language and one column for each bucket, so its size does not depend on the corpus.  It is
broadcast, and each Arrow batch is scored by table look-ups in numpy.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from civicpulse.llm.common import code_point_chunks, hashed_grams, small_batches, texts

GRAMS = (1, 2, 3)
BUCKETS = 1 << 16
EVIDENCE = 200
UNDETERMINED = "und"
LETTER = re.compile(r"[^\W\d_]")  # with numerals such as ½, which are no letters


@dataclass
class LanguageModel:
    """``weights[language, bucket]`` are log-probabilities; the last column, for no n-gram, is zero."""

    languages: list[str]
    prior: np.ndarray
    weights: np.ndarray


def train(labelled: DataFrame, text: str = "text", lang: str = "lang", smoothing: float = 0.5) -> LanguageModel:
    """Learn from all rows whose text and language are given.

    Only sums come to the driver: at most ``BUCKETS`` numbers for each language.  Without any
    labelled row the model knows no language, and everything is undetermined.
    """

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        known: dict[str, int] = {}
        sums = np.zeros((0, BUCKETS + 1), np.int64)
        rows: list[int] = []
        for batch in small_batches(batches):
            of = [known.setdefault(x, len(known)) for x in batch.column(1).to_pylist()]
            rows += [0] * (len(known) - len(rows))
            sums = np.concatenate([sums, np.zeros((len(known) - len(sums), BUCKETS + 1), np.int64)])
            for x in of:
                rows[x] += 1
            row_lang = np.array(of, np.int64)
            for owner, starts, codes in code_point_chunks(x.lower() for x in texts(batch.column(0))):
                lengths = np.diff(np.append(starts, len(codes)))
                base = np.repeat(row_lang[owner] * (BUCKETS + 1), lengths)
                for n in GRAMS:
                    sums += np.bincount(base + hashed_grams(codes, starts, n, BUCKETS), minlength=sums.size).reshape(sums.shape)
        for name, x in known.items():
            at = np.flatnonzero(sums[x, :BUCKETS])
            yield pa.record_batch([pa.array([name] * (len(at) + 1)), pa.array(np.append(at, -1), pa.int32()), pa.array(np.append(sums[x, at], rows[x]), pa.int64())], names=["lang", "bucket", "n"])

    counted = (
        labelled.select(F.col(text).alias("text"), F.col(lang).alias("lang")).where("text is not null and lang is not null")
        .mapInArrow(count, "lang string, bucket int, n bigint")
        .groupBy("lang", "bucket").agg(F.sum("n").alias("n"))
        .toPandas()
    )
    languages = sorted(counted["lang"].unique())
    prior, weights = np.zeros(len(languages)), np.zeros((len(languages), BUCKETS + 1), np.float32)
    for i, name in enumerate(languages):
        own = counted[counted["lang"] == name]
        grams = own[own["bucket"] >= 0]
        n = np.full(BUCKETS, smoothing)
        n[grams["bucket"]] += grams["n"]
        weights[i, :BUCKETS] = np.log(n / n.sum())
        prior[i] = own.loc[own["bucket"] < 0, "n"].sum()
    return LanguageModel(languages, np.log(prior / prior.sum()) if len(prior) else prior, weights)


def predict(docs: DataFrame, model: LanguageModel, text: str = "text", keep: tuple[str, ...] = ("doc_id",)) -> DataFrame:
    """The ``keep`` columns of every row with ``lang_pred`` and ``score``.

    The score is the posterior probability of the named language, where a long text counts as
    ``EVIDENCE`` n-grams of its average kind; so it stays informative.  A text that is null or has
    no letter is ``und`` with score 0.  Of equally likely languages the first by name wins.
    """
    spark = docs.sparkSession
    shared = spark.sparkContext.broadcast(model)
    place = keep.index(text) if text in keep else len(keep)  # no text is sent twice
    schema = T.StructType([docs.schema[c] for c in keep] + [T.StructField("lang_pred", T.StringType()), T.StructField("score", T.DoubleType())])

    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        m = shared.value
        for batch in small_batches(batches):
            rows = texts(batch.column(place))
            sums, grams = np.zeros((len(m.languages), len(rows))), np.zeros(len(rows))
            for owner, starts, codes in code_point_chunks(x.lower() for x in rows):
                np.add.at(grams, owner, len(GRAMS) * np.diff(np.append(starts, len(codes))))
                for n in GRAMS:
                    h = hashed_grams(codes, starts, n, BUCKETS)
                    for i, w in enumerate(m.weights):
                        np.add.at(sums[i], owner, np.add.reduceat(w[h], starts))
            names, scores = [UNDETERMINED] * len(rows), np.zeros(len(rows))
            if m.languages:
                z = sums * np.minimum(1, EVIDENCE / np.maximum(grams, 1)) + m.prior[:, None]
                z = np.exp(z - z.max(axis=0))
                best, sure = z.argmax(axis=0), z.max(axis=0) / z.sum(axis=0)
                for i, x in enumerate(rows):
                    if any(m[0].isalpha() for m in LETTER.finditer(x)):
                        names[i], scores[i] = m.languages[best[i]], sure[i]
            yield pa.RecordBatch.from_arrays([*batch.columns[: len(keep)], pa.array(names, pa.string()), pa.array(scores)], names=schema.names)

    return docs.select(*keep, *([] if text in keep else [F.col(text).alias("_text")])).mapInArrow(score, schema)
