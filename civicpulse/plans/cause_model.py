"""Causes of events learned from hand labels, with confidences that hold on labels the model hasn't seen.

A naive Bayes model over the words and word pairs of the notes, weighted by how rare they are among all
events.  Spark counts terms by label and fold of the labelled events in one pass.  The model without
any of the folds is a difference of these counts, so every labelled event can be judged by models that
have never seen its own label.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from civicpulse.sources import store

TERMS = 1 << 16
FOLDS = 5
SMOOTHING = 1.0
PRIOR_ROWS = 200
PART_ROWS = 1000
QUOTED = r"\"[^\"]*\""
NO_LABELS = "other"


def note_terms(notes: str) -> Column:
    """Distinct hashed words and word pairs of the notes, without quoted banner text and numbers."""
    words = F.filter(F.split(F.lower(F.regexp_replace(notes, QUOTED, " ")), r"[^\p{L}]+"), lambda w: F.length(w) > 1)

    def hashed(words: Column) -> Column:
        n = F.greatest(F.size(words) - 1, F.lit(0))
        pairs = F.zip_with(F.slice(words, F.lit(1), n), F.slice(words, F.lit(2), n), lambda a, b: F.concat(a, F.lit(" "), b))
        return F.array_distinct(F.transform(F.concat(words, pairs), lambda t: F.xxhash64(t).bitwiseAND(F.lit(TERMS - 1)).cast("int")))

    # as the one entry of an array, the words are split once and not at every use
    return F.coalesce(F.get(F.transform(F.array(words), hashed), F.lit(0)), F.array().cast("array<int>"))


def event_terms(events: DataFrame) -> DataFrame:
    """event_id_cnty and ``terms`` of events with notes."""
    return events.select("event_id_cnty", note_terms("notes").alias("terms"))


class Counts:
    """Labelled events by fold and label, the terms in them, and the weight of each term."""

    def __init__(self, events: np.ndarray, terms: np.ndarray, weights: np.ndarray):
        self.events, self.terms, self.weights = events, terms, weights
        self.model = lru_cache(maxsize=64)(self._model)

    def __reduce__(self):
        return Counts, (self.events, self.terms, self.weights)

    def _model(self, without: frozenset[int]) -> tuple[np.ndarray, np.ndarray]:
        """Log priors and term weights of each label, learned from all folds but ``without``."""
        folds = [f for f in range(FOLDS) if f not in without]
        events, uses = self.events[folds].sum(0), self.terms[folds].sum(0) * self.weights
        priors = np.where(events > 0, np.log((events + 1) / (events.sum() + len(events))), -np.inf)
        scores = np.log((uses + SMOOTHING) / (uses.sum(1, keepdims=True) + SMOOTHING * np.count_nonzero(self.weights)))
        return priors, np.ascontiguousarray((scores * self.weights).T)

    def judge(self, events: pa.ListArray, without: frozenset[int] = frozenset()) -> tuple[np.ndarray, np.ndarray]:
        """The best label for each event, given by its terms, and how far it is ahead of the second, on a logarithmic scale."""
        priors, scores = self.model(without)
        parts = [self._totals(events.slice(start, PART_ROWS), scores) for start in range(0, len(events), PART_ROWS)]
        total = priors + np.concatenate([np.zeros((0, len(priors)), scores.dtype), *parts])
        best, rows = total.argmax(1), np.arange(len(total))
        first = total[rows, best]
        total[rows, best] = -np.inf
        known = np.isfinite(first)
        ahead = np.where(known, first, 0.0) - total.max(1)
        return best, np.where(known, np.log1p(np.minimum(ahead, 1e6)), 0.0)

    @staticmethod
    def _totals(events: pa.ListArray, scores: np.ndarray) -> np.ndarray:
        """The sum of the scores of each event's terms."""
        sizes = events.value_lengths().to_numpy(zero_copy_only=False)
        starts, total = np.cumsum(sizes) - sizes, np.zeros((len(events), scores.shape[1]), scores.dtype)
        if sizes.any():
            total[sizes > 0] = np.add.reduceat(scores[events.flatten().to_numpy()], starts[sizes > 0])
        return total


def rising_steps(scores: np.ndarray, right: np.ndarray, n: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Isotonic regression: the non-decreasing share of right answers by score, as points to interpolate.

    ``right`` of ``n`` answers are right at each score.  Up to ``PRIOR_ROWS`` further answers with the
    average share are added, so that a few labels can't make a confidence of 0 or 1.
    """
    if not n.sum():
        return np.zeros(1), np.zeros(1)
    order = np.argsort(scores)
    extra = n * min(1.0, PRIOR_ROWS / n.sum())
    steps: list[list[float]] = []
    for score, hits, size in zip(scores[order], (right + extra * right.sum() / n.sum())[order], (n + extra)[order], strict=True):
        steps.append([score, score, hits, size])
        while len(steps) > 1 and steps[-2][2] * steps[-1][3] >= steps[-1][2] * steps[-2][3]:
            _, last, hits, size = steps.pop()
            steps[-1] = [steps[-1][0], last, steps[-1][2] + hits, steps[-1][3] + size]
    return np.array([s[i] for s in steps for i in (0, 1)]), np.repeat([s[2] / s[3] for s in steps], 2)


def learn_causes(events: DataFrame, labels: DataFrame, label: str, root: str) -> tuple[DataFrame, DataFrame]:
    """Label every event and judge the model on the labelled ones.

    ``events`` has event_id_cnty and notes, or their ``event_terms``; ``labels`` has event_id_cnty and ``label``.  Returns two tables
    stored under ``root``: (event_id_cnty, cause, confidence) for every event, and (event_id_cnty,
    true_cause, predicted_cause, confidence, correct) for every labelled one, from a model and
    confidences that its own label had no part in.  A confidence is the share of right answers among
    unseen labels that were as clear.  Without any labels every cause is "other", with confidence 0.
    """
    spark = events.sparkSession
    known = labels.where(F.col(label).isNotNull()).select("event_id_cnty", F.col(label).alias("true_cause"))
    fold = F.pmod(F.xxhash64("event_id_cnty"), F.lit(FOLDS)).cast("int")
    rows = store.write_and_read((events if "terms" in events.columns else event_terms(events)).join(known, "event_id_cnty", "left").withColumn("fold", fold), f"{root}/terms")
    labelled = rows.where("true_cause is not null")
    sizes = labelled.groupBy("fold", "true_cause").count().toPandas()
    names = sorted(sizes["true_cause"].unique()) or [NO_LABELS]
    place = {name: i for i, name in enumerate(names)}
    n_events, n_terms, weights = np.zeros((FOLDS, len(names))), np.zeros((FOLDS, len(names), TERMS), np.float32), np.zeros(TERMS, np.float32)
    n_events[sizes["fold"], sizes["true_cause"].map(place).astype(int)] = sizes["count"]
    found = labelled.select("fold", "true_cause", F.explode("terms").alias("term")).groupBy("fold", "true_cause", "term").count().toPandas()
    n_terms[found["fold"], found["true_cause"].map(place).astype(int), found["term"]] = found["count"]
    spread = rows.select(F.explode("terms").alias("term")).groupBy("term").count().where("count > 1").toPandas()
    weights[spread["term"]] = np.log((rows.count() + 1) / (spread["count"] + 1))
    counts = spark.sparkContext.broadcast(Counts(n_events, n_terms, weights))

    def judge_unseen(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """Each labelled event by models without its fold; ``other`` is a second fold left out, or its own."""
        for batch in batches:
            for own in range(FOLDS):
                part = batch.filter(pc.equal(batch["fold"], own))
                for other in range(FOLDS):
                    best, clear = counts.value.judge(part["terms"], frozenset((own, other)))
                    yield pa.RecordBatch.from_pydict({
                        "event_id_cnty": part["event_id_cnty"], "true_cause": part["true_cause"], "predicted_cause": pa.array([names[i] for i in best], pa.string()),
                        "fold": part["fold"], "other": pa.array([other] * len(part), pa.int32()), "clear": pa.array(clear, pa.float64()),
                    })

    judged = store.write_and_read(labelled.select("event_id_cnty", "terms", "true_cause", "fold").mapInArrow(judge_unseen, "event_id_cnty string, true_cause string, predicted_cause string, fold int, other int, clear double"), f"{root}/judged")
    right = (F.col("true_cause") == F.col("predicted_cause")).cast("int")
    # answers of events outside a fold, by models without it, calibrate the confidences inside it
    pooled = judged.groupBy(F.when(F.col("other") == F.col("fold"), FOLDS).otherwise(F.col("other")).alias("use"), F.round("clear", 2).alias("clear")).agg(F.sum(right).alias("right"), F.count(F.lit(1)).alias("n")).toPandas()
    steps = [rising_steps(*(part[c].to_numpy(float) for c in ("clear", "right", "n"))) for part in (pooled[pooled["use"] == use] for use in range(FOLDS + 1))]

    @F.pandas_udf("double")
    def confidence(clear: pd.Series, use: pd.Series) -> pd.Series:
        return pd.Series([float(np.interp(c, *steps[u])) for c, u in zip(clear, use, strict=True)], dtype=float)

    def judge_all(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            best, clear = counts.value.judge(batch["terms"])
            yield pa.RecordBatch.from_pydict({"event_id_cnty": batch["event_id_cnty"], "cause": pa.array([names[i] for i in best], pa.string()), "confidence": pa.array(np.interp(clear, *steps[FOLDS]), pa.float64())})

    evaluated = judged.where("other = fold").select("event_id_cnty", "true_cause", "predicted_cause", confidence("clear", "fold").alias("confidence"), (right == 1).alias("correct"))
    predicted = rows.select("event_id_cnty", "terms").mapInArrow(judge_all, "event_id_cnty string, cause string, confidence double")
    return store.write_and_read(predicted, f"{root}/causes"), store.write_and_read(evaluated, f"{root}/evaluation")
