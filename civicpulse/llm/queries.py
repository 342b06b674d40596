"""The corpus operators applied to the tables of a folder: ``*_query(spark, base_dir)``.

Each query reads whole tables and derives plain columns (counts, digests) from what its operator
returns.  Tokenizer files come from the folder in the environment variable ``TOKENIZER_DIR``.
"""

from __future__ import annotations

import os
from pathlib import Path

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from civicpulse.llm import decontamination, hilbert_clusters, jaccard_join, language_id, main_text, mixing, personal_data, piece_lattice, quality_rules, source_divergence, token_counts, token_files
from civicpulse.llm.common import read
from civicpulse.sources import store

TOKEN_LIMIT = 4096
END_ID = 1
SOURCE_WEIGHTS = (5, 2, 1)


def tokenizer_file(name: str) -> bytes:
    return Path(os.environ["TOKENIZER_DIR"], name).read_bytes()


def personal_data_query(spark: SparkSession, base_dir: str) -> DataFrame:
    """Personal data in every document: counts and a digest of what plain rules find, and all spans."""
    found = personal_data.find_personal_data(read(spark, base_dir, "documents"))
    listed = lambda spans: F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ",")
    counts = [F.size(F.filter("plain", lambda s: s["kind"] == kind)).cast("long").alias(f"n_{kind}") for kind in personal_data.KINDS]
    return found.withColumn("plain", F.filter("spans", lambda s: s["base"])).select("doc_id", *counts, F.sha2(listed("plain"), 256).alias("base_sha256"), listed("spans").alias("spans"))


def token_counts_query(spark: SparkSession, base_dir: str) -> DataFrame:
    """Bytes and tokens of every document, and whether it is over the length limit."""
    counts = token_counts.count_tokens(read(spark, base_dir, "documents"), tokenizer_file("piece_bpe_32k.model"))
    return counts.withColumn("over_limit", F.col("n_tokens") > TOKEN_LIMIT)


def piece_ids_query(spark: SparkSession, base_dir: str) -> DataFrame:
    """SentencePiece ids of every document, and whether decoding them gives the text back."""
    pieces = piece_lattice.read_pieces(tokenizer_file("piece_bpe_32k.model"))
    decoded = piece_lattice.decode(piece_lattice.encode(read(spark, base_dir, "documents"), pieces), pieces)
    return decoded.select("doc_id", F.size("ids").cast("long").alias("n_tokens"), "ids", (F.xxhash64("decoded") == F.col("text_hash")).alias("restored"))


def token_files_query(spark: SparkSession, base_dir: str) -> DataFrame:
    """Write the corpus as token-id files; from these, each document's place, length and checksum."""
    path = f"{store.fresh_root(spark, 'token-files')}/ids.orc"
    token_files.write_token_files(read(spark, base_dir, "documents"), path, tokenizer_file("word_bpe_49k.json").decode(), END_ID)
    return token_files.with_checksum(token_files.read_token_files(spark, path)).select("doc_id", "start", "n_tokens", "ids_crc32")


def contamination_query(spark: SparkSession, base_dir: str) -> DataFrame:
    """Words of every document that lie in passages of the benchmark, and the items they come from."""
    found = decontamination.find_contamination(read(spark, base_dir, "documents"), read(spark, base_dir, "benchmark"))
    return found.select(
        "doc_id", "n_words", "n_hit", F.size("items").cast("long").alias("n_items"), F.sha2(F.array_join("items", ","), 256).alias("items_sha256"),
        (F.col("n_hit") > 0).alias("contaminated"), F.size("near_items").cast("long").alias("n_near_items"),
    )


def held_out(doc_id: str = "doc_id"):
    """A quarter of the documents, by a checksum of the id; none of them is ever trained on."""
    return F.coalesce(F.pmod(F.crc32(F.col(doc_id).cast("string").cast("binary")), F.lit(4)) == 2, F.lit(False))


def language_query(spark: SparkSession, base_dir: str) -> DataFrame:
    """Language of every document, by a model trained on the labelled ones that aren't held out."""
    docs = read(spark, base_dir, "documents")
    model = language_id.train(docs.where(~held_out()))
    return language_id.predict(docs, model).select("doc_id", held_out().alias("held_out"), "lang_pred", "score")


def main_text_query(spark: SparkSession, base_dir: str) -> DataFrame:
    """The article of every page, without what surrounds it."""
    pages = read(spark, base_dir, "pages")
    return main_text.extract_main_text(pages, weights=main_text.train(pages)).withColumn("n_chars", F.length("text").cast("long"))


def quality_query(spark: SparkSession, base_dir: str) -> DataFrame:
    """Text statistics of every document and whether it is kept, by plain rules and a learned quality score."""
    docs = read(spark, base_dir, "documents")
    return quality_rules.apply_rules(docs, quality_rules.train(docs, read(spark, base_dir, "labels")))


def near_duplicates_query(spark: SparkSession, base_dir: str) -> DataFrame:
    """The group of near-duplicates that each document belongs to."""
    return jaccard_join.near_duplicates(read(spark, base_dir, "documents"))


def source_mix_query(spark: SparkSession, base_dir: str) -> DataFrame:
    """How much a mix of all documents takes of each, with sources weighted 5, 2, 1 and so on by name."""
    docs = read(spark, base_dir, "documents")
    rank = F.row_number().over(Window.orderBy(F.col("source").asc_nulls_last()))
    weights = docs.select("source").distinct().select("source", F.get(F.array(*map(F.lit, SOURCE_WEIGHTS)), (rank - 1) % len(SOURCE_WEIGHTS)).alias("weight"))
    return mixing.mixed_words(docs, weights).select("doc_id", "size", "source_size", "target", "taken")


def vector_clusters_query(spark: SparkSession, base_dir: str) -> DataFrame:
    """The cluster of every vector, with the spread and a digest of the cluster's centroid."""
    assigned, centroids = hilbert_clusters.cluster_vectors(read(spark, base_dir, "embeddings"))
    within = lambda total: F.least(total, F.lit(hilbert_clusters.LONGEST)).cast("long")
    known = centroids.select("cluster", within(F.col("inertia")).alias("cluster_inertia"), within(F.sum("inertia").over(Window.partitionBy())).alias("inertia"), F.sha2(F.array_join(F.col("components").cast("array<string>"), ","), 256).alias("centroid_sha256"))
    return assigned.join(F.broadcast(known), "cluster").select("vec_id", "cluster", "distance", "cluster_inertia", "inertia", "centroid_sha256")


def source_divergence_query(spark: SparkSession, base_dir: str) -> DataFrame:
    """How the sources of each language differ from each other, and the terms typical of each."""
    return source_divergence.source_divergences(read(spark, base_dir, "documents"))
