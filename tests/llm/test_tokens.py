"""Token counts, ids and files against the tokenizer libraries."""

import os
import random
import zlib
from pathlib import Path

import numpy as np
import pytest

from civicpulse.llm import piece_lattice, token_counts, token_files
from civicpulse.sources import store

TEXTS = ["", None, " ", "  two  spaces ", "a\n\nb\tc", "😀é中文字符 naïve", "x" * 500, "The quick brown fox; it's 12,345 m² <s> </s>", "Same", "Same", "a▁b ▁c▁▁", "▁"]


@pytest.fixture(scope="module")
def docs(spark):
    # made-up words for the test
    rng = random.Random(3)
    words = " ".join("".join(rng.choice("etaoinshrdlu") for _ in range(rng.randint(1, 25))) for _ in range(3000))
    return spark.createDataFrame([(i, t, "x") for i, t in enumerate([*TEXTS, words])], "doc_id long, text string, token string")


def tokenizer(name):
    return Path(os.environ["TOKENIZER_DIR"], name).read_bytes()


def test_pieces_equal_the_library(spark, docs):
    import sentencepiece

    model = tokenizer("piece_bpe_32k.model")
    library, pieces = sentencepiece.SentencePieceProcessor(model_proto=model), piece_lattice.read_pieces(model)
    ids = {r.doc_id: library.encode(r.text or "") for r in docs.collect()}
    encoded = piece_lattice.decode(piece_lattice.encode(docs, pieces), pieces).collect()
    assert {r.doc_id: r.ids for r in encoded} == ids
    # the model's sign for a space and a space have the same ids
    assert {r.doc_id: r.decoded for r in encoded} == {r.doc_id: (r.text or "").replace("▁", " ") for r in docs.collect()}
    assert {r.doc_id: r.n_tokens for r in token_counts.count_tokens(docs, model).collect()} == {k: len(x) for k, x in ids.items()}


def test_repeated_rows_are_each_encoded(spark):
    # made-up words for the test
    rows = spark.createDataFrame([(1, "qzxv wvutq"), (1, "qzxv wvutq"), (1, "other"), (None, "qzxv"), (None, None)], "doc_id long, text string")
    pieces = piece_lattice.read_pieces(tokenizer("piece_bpe_32k.model"))
    decoded = piece_lattice.decode(piece_lattice.encode(rows, pieces), pieces).collect()
    assert sorted((r.doc_id or 0, r.decoded) for r in decoded) == sorted((r.doc_id or 0, r.text or "") for r in rows.collect())


def test_decoding_keeps_null_and_empty_lists(spark):
    pieces = piece_lattice.read_pieces(tokenizer("piece_bpe_32k.model"))
    rows = spark.createDataFrame([(1, None), (2, []), (3, pieces.byte_ids[32:36])], "doc_id long, ids array<int>")
    assert [r.decoded for r in piece_lattice.decode(rows.coalesce(1), pieces).orderBy("doc_id").collect()] == [None, "", '!"#']


def test_common_pre_tokens_are_bounded(spark, monkeypatch):
    table = spark.createDataFrame([(f"t{i}", 1 + 5000 // (i + 1)) for i in range(300)] + [("x" * 99, 9999)], "token string, uses long")
    for most in (0, 10, 100, 301):
        monkeypatch.setattr(token_counts, "COMMON_PRE_TOKENS", most)
        kept = {r.token for r in token_counts._common(table).collect()}
        assert most * 0.7 <= len(kept) <= most and kept == {f"t{i}" for i in range(len(kept))} or most == 301 and len(kept) == 300


def test_files_give_the_ids_back(spark, docs):
    from tokenizers import Tokenizer

    content = tokenizer("word_bpe_49k.json").decode()
    path = f"{store.fresh_root(spark, 'test')}/ids.orc"
    token_files.write_token_files(docs, path, content, 1)
    rows = token_files.with_checksum(token_files.read_token_files(spark, path)).orderBy("doc_id").collect()
    start = 0
    for r, d in zip(rows, docs.orderBy("doc_id").collect(), strict=True):
        ids = [*Tokenizer.from_str(content).encode(d.text or "", add_special_tokens=False).ids, 1]
        assert (r.start, r.n_tokens, r.ids_crc32) == (start, len(ids), zlib.crc32(np.array(ids, "<u4").tobytes()))
        start += len(ids)


def test_empty_table(spark):
    none = spark.createDataFrame([], "doc_id long, text string")
    model = tokenizer("piece_bpe_32k.model")
    assert token_counts.count_tokens(none, model).count() == piece_lattice.encode(none, piece_lattice.read_pieces(model)).count() == 0
