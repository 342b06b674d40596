"""Prepare a text corpus for training: five stages, each over all documents that the one before kept.

1. ``language``: documents whose language can't be told are dropped; ``lang`` holds what the text is in.
2. ``near_duplicates``: one document of each group of near-duplicates stays, and one row of those
   that repeat an id and text.
3. ``decontamination``: documents that hold a passage of the benchmark are dropped.
4. ``personal_data``: personal data is replaced by its kind, such as ``[email]``.
5. ``piece_ids``: texts are encoded as SentencePiece ids.

Stages decide by row: a row is known by its id and a digest of its text, so rows without an id, or
different texts under one id, are judged each on its own.

``run`` writes each stage as Parquet under the shared checkpoint folder and reads it back, so a lost
executor never costs more than the running stage.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from civicpulse.llm import decontamination, jaccard_join, language_id, personal_data, piece_lattice
from civicpulse.llm.common import marked_by, read, stored
from civicpulse.llm.queries import held_out, tokenizer_file

MIN_LANGUAGE_SCORE = 0.5


def language(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep documents with a recognised language, and correct ``lang``."""
    model = language_id.train(docs.where(~held_out()))
    place = {c: f"_{i}" for i, c in enumerate(docs.columns)}  # a table may have columns named like the results
    named = language_id.predict(docs.toDF(*place.values()), model, text=place["text"], keep=tuple(place.values()))
    sure = named.where((F.col("lang_pred") != language_id.UNDETERMINED) & (F.col("score") >= MIN_LANGUAGE_SCORE))
    return sure.select(*[F.col("lang_pred" if c == "lang" else own).alias(c) for c, own in place.items()])


def _row() -> Column:
    """What tells rows apart; in order, rows with an id come first, by their id."""
    return F.struct(F.col("doc_id").isNull().alias("no_id"), "doc_id", F.md5("text").alias("digest"))


def near_duplicates(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep the document with the smallest id of each group, once.

    A document without an id stays only if none of its group has one.  Of rows with the same id and
    text one stays, whatever their other columns hold.
    """
    groups = jaccard_join.near_duplicates(docs.select(_row().alias("row"), "text"), key="row")
    judged = groups.groupBy("row").agg(F.max(F.col("row") != F.col("component_id")).alias("dropped"), F.count("*").alias("copies"))
    judged = stored(judged.where("dropped or copies > 1"), "judged")
    return _without(docs, judged, judged.where("dropped"), once=True)


def _without(docs: DataFrame, doubtful: DataFrame, dropped: DataFrame, once: bool = False) -> DataFrame:
    """``docs`` without the rows in ``dropped``; with ``once``, of equal rows in ``doubtful`` one stays.

    Only rows that a bitmap marks as possibly doubtful are moved to be compared; the rest stays in place.
    """
    marked = marked_by(doubtful, "row")(_row())
    rest = docs.where(marked).select(_row().alias("row"), F.struct("*").alias("doc")).join(dropped.select("row"), "row", "left_anti")
    return docs.where(~marked).unionByName((rest.dropDuplicates(["row"]) if once else rest).select("doc.*"))


def decontaminate(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep documents without a passage of the benchmark; other texts under the same id have no say."""
    found = decontamination.find_contamination(docs.select(_row().alias("row"), "text"), read(spark, sf_dir, "benchmark"), key="row")
    found = stored(found.where("n_hit > 0").select("row"), "contaminated")
    return _without(docs, found, found)


def mask_personal_data(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Replace every span of personal data by its kind in brackets."""
    return personal_data.mask_personal_data(docs)


def piece_ids(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """``doc_id`` and ``ids`` of every document left."""
    return piece_lattice.encode(docs, piece_lattice.read_pieces(tokenizer_file("piece_bpe_32k.model"))).select("doc_id", "ids")


STAGES = [
    ("language", language),
    ("near_duplicates", near_duplicates),
    ("decontamination", decontaminate),
    ("personal_data", mask_personal_data),
    ("piece_ids", piece_ids),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to the table ``documents`` of a folder."""
    docs = read(spark, sf_dir, "documents")
    for name, stage in STAGES:
        docs = stored(stage(spark, docs, sf_dir), name)
    return docs
