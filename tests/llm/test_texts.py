"""Main text, quality, language, contamination and preference pairs; all texts are made up for the tests."""

import random
import re

import numpy as np
import pyarrow as pa
from pyspark.sql import functions as F

from civicpulse.llm import decontamination, language_id, main_text, preferences, quality_rules, word_hashes

PAGE = """<html><head><title>x</title><script>var a = "</p>";</script></head><body><header class="top"><a href=/>Site</a></header>
<div id="cookie-notice">We use cookies. Accept all of them now, please, for a better experience.</div><nav><a href=1>Home</a></nav>
<div class=content><h1>A title &amp; more</h1><p>A first paragraph with <b>bold</b>text, and a fair number of words.<p>Short.
<ul><li>One item</li><li>Two items</li></ul></div><div id=comments><p>I liked this article very much, thank you.</p></div>
<form>Search</form><footer>&copy; Someone</footer></body></html>"""


def test_main_text(spark):
    pages = spark.createDataFrame([(1, "u", PAGE), (2, None, None), (3, "u", "<p")], "page_id long, url string, html string")
    got = {r.page_id: r.text for r in main_text.extract_main_text(pages).collect()}
    assert got == {1: "A title & more A first paragraph with boldtext, and a fair number of words. Short. One item Two items", 2: "", 3: ""}


def test_end_tags_left_out():
    article = "<article><h1>A title</h1><p>A paragraph after the menu, with a fair number of words.</p></article>"
    expected = "A title A paragraph after the menu, with a fair number of words."
    for rows in ("<dl>" + "<dt>Term<dd>Meaning" * 100 + "</dl>", "<table>" + "<tr><td>One<th>Two" * 100 + "</table>", "<section><div>" * 100 + "Menu"):
        assert main_text.main_text(f"<nav>{rows}</nav>{article}") == expected
    assert main_text.main_text(f"<table><tr><td class=sidebar><p>Menu<tr><td>{article}</table>") == expected
    assert main_text.main_text(f"<nav>Menu</section></nav></nav>{article}") == expected


def test_icons_hide_no_text():
    for icon in ("<svg/>", "<svg class='a>b' />", "<MATH />", "<svg><path d='M0 0'/><text>Hidden</text></svg>", "<svg-icon name=x></svg-icon>"):
        page = f"<article>{icon}<p>A first paragraph with a fair number of words.</p>{icon}<p>A second paragraph, after the icon.</p></article>"
        assert main_text.main_text(page) == "A first paragraph with a fair number of words. A second paragraph, after the icon."


ARTICLE = "<article><h1>A title</h1><p>A paragraph with a fair number of words, as articles have.</p></article>"


def test_names_around_an_article_say_nothing():
    around = ["<div class='layout has-sidebar'>", "<div class='content no-sidebar'>", "<div class='post comments-open'>", "<div class=page-with-header>", "<section class='news social-policy'>", "<form id=aspnetForm>"]
    for start in around:
        page = f"<body><nav><a href=1>Home</a></nav>{start}{ARTICLE}<div class=sidebar><p>Read the most popular stories of the week here, chosen for you.</p></div></body>"
        assert main_text.main_text(page) == "A title A paragraph with a fair number of words, as articles have."
    inside = "<article><header class=entry-header><h1>A title</h1></header><p>A paragraph with a fair number of words.</p><div id=comments><p>I liked this article very much, thank you for it.</p></div></article>"
    assert main_text.main_text(f"<header><h2>Site</h2></header>{inside}") == "A title A paragraph with a fair number of words."
    teasers = "<div class=related><article><p>Another story that may please the readers of this one.</p></article></div>"
    assert main_text.main_text(f"<div class=page>{inside}{teasers}</div>") == "A title A paragraph with a fair number of words."


def test_cut_changes_blocks_that_their_neighbours_outweigh():
    long = "<p>A paragraph with a fair number of words, as articles have.</p>"
    page = f"<div><h1>A title of some words</h1>{long}<p>Yes</p>{long}</div><ul><li><a href=1>Home</a></li><li>More</li><li><a href=2>News</a></li></ul>"
    found = main_text.blocks(page)
    alone = [b.text for b, s in zip(found, main_text.scores_of(found, main_text.START_WEIGHTS), strict=True) if s > 0]
    assert "Yes" not in alone and "Yes" in main_text.main_text(page) and "More" not in main_text.main_text(page)


def test_learned_weights(spark, data_dir):
    pages = spark.read.parquet(f"{data_dir}/sf0.01/pages.parquet")
    weights = main_text.train(pages)
    assert (weights != main_text.START_WEIGHTS).any() and (main_text.train(pages.limit(0)) == main_text.START_WEIGHTS).all()
    # without the landmark elements the learned classifier and the cut find nearly all of the same text
    same = lost = 0
    for html in [r.html for r in pages.limit(100).collect() if r.html]:
        whole, bare = main_text.main_text(html, weights), main_text.main_text(re.sub("</?(article|nav|footer)>", lambda m: "</div>" if m[0][1] == "/" else "<div>", html), weights)
        same += len(set(whole.split()) & set(bare.split()))
        lost += len(set(whole.split()) ^ set(bare.split()))
    assert lost < 0.1 * same


def test_cut_is_minimal():
    rng = random.Random(1)
    for _ in range(100):
        n = rng.randint(1, 8)
        scores = [rng.uniform(-3, 3) for _ in range(n)]
        edges = [(a, b, rng.uniform(0, 2)) for a in range(n) for b in range(a) if rng.random() < 0.5]
        cost = lambda keep: sum(abs(s) for s, k in zip(scores, keep, strict=True) if k != (s > 0)) + sum(w for a, b, w in edges if keep[a] != keep[b])
        assert abs(cost(main_text.minimum_cut(scores, edges)) - min(cost([bool(m >> i & 1) for i in range(n)]) for m in range(1 << n))) < 1e-6


def test_quality_on_held_out_rows(spark, data_dir):
    docs, labels = (spark.read.parquet(f"{data_dir}/sf0.01/{t}.parquet") for t in ("documents", "labels"))
    held = F.crc32(F.col("doc_id").cast("string").cast("binary")) % 4 == 2
    judged = quality_rules.apply_rules(docs, quality_rules.train(docs, labels.where(~held))).join(labels.where(held), "doc_id")
    assert judged.agg(F.avg((F.col("kept") == (F.col("quality") == 1)).cast("int"))).first()[0] > 0.9


def test_text_statistics_without_labels(spark):
    text = "one two three four five six\n#a\n\n#a\none two three four five six"
    docs = spark.createDataFrame([(1, text), (2, None), (3, " \n ")], "doc_id long, text string")
    labels = spark.createDataFrame([], "doc_id long, quality int")
    rows = {r.doc_id: r for r in quality_rules.apply_rules(docs, quality_rules.train(docs, labels)).collect()}
    assert (rows[1].n_words, rows[1].n_symbols, rows[1].n_dup_lines, rows[1].n_repeat_words, rows[1].base_failed) == (14, 2, 2, 12, True)
    assert (rows[2].n_words, rows[3].n_words, rows[2].kept, rows[2].probability) == (0, 0, False, None)


def test_words_longer_than_a_piece(monkeypatch):
    rng = random.Random(3)
    texts = pa.array(["".join(rng.choices("abcé \n", (9, 9, 9, 9, 1, 1), k=rng.randint(0, 120))) for _ in range(300)])
    hashes = lambda: np.concatenate([h for _, _, h in word_hashes.word_hashes(texts, word_hashes.byte_values())]).tolist()
    whole = hashes()
    assert len(whole) == sum(len(t.split()) for t in texts.to_pylist())
    monkeypatch.setattr(word_hashes, "CHUNK_BYTES", 8)
    assert hashes() == whole


def test_language_on_held_out_rows(spark, data_dir):
    docs = spark.read.parquet(f"{data_dir}/sf0.01/documents.parquet")
    model = language_id.train(docs.where("doc_id % 4 != 1"))
    named = language_id.predict(docs.where("doc_id % 4 = 1"), model, keep=("doc_id", "lang"))
    assert named.agg(F.avg((F.col("lang") == F.col("lang_pred")).cast("int"))).first()[0] > 0.95
    odd = spark.createDataFrame([(1, None), (2, "12 !"), (3, "½ ² ③ _")], "doc_id long, text string")
    assert {(r.lang_pred, r.score) for r in language_id.predict(odd, model).collect()} == {("und", 0.0)}


def test_contamination_equals_plain_search(spark):
    rng = random.Random(2)
    word = lambda n: [f"w{rng.randint(0, 40)}" for _ in range(n)]
    items = [(str(i), " ".join(word(rng.randint(1, 25)))) for i in range(20)] + [("none", None), ("blank", " ")]
    texts = [" ".join(word(30) + (items[i % 20][1].upper().split() if i % 2 else []) + word(5)) for i in range(40)] + [None, ""]
    docs, bench = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string"), spark.createDataFrame(items, "item_id string, text string")
    split = lambda t: re.findall("[a-z0-9]+", (t or "").lower())
    for r in decontamination.find_contamination(docs, bench).collect():
        own, hit, found = split(texts[r.doc_id]), set(), set()
        for item, text in items:
            words = split(text)
            for window in {tuple(words[i : i + 10]) for i in range(max(1, len(words) - 9))} - {()}:
                for at in range(len(own) - len(window) + 1):
                    if tuple(own[at : at + len(window)]) == window:
                        hit |= set(range(at, at + len(window)))
                        found.add(item)
        assert (r.n_words, r.n_hit, r["items"]) == (len(own), len(hit), sorted(found))


def test_preference_pairs(spark):
    schema = "conv_id long, turn int, role string, text string"
    chosen = spark.createDataFrame([(1, 0, "user", "Hi"), (1, 1, "assistant", "Hello é"), (2, 0, "user", None), (3, 0, "user", "alone")], schema)
    rejected = spark.createDataFrame([(1, 1, "assistant", "No"), (1, 0, "user", "Hi"), (2, 0, "user", None)], schema)
    rows = {r.conv_id: r for r in preferences.format_preferences(chosen, rejected).collect()}
    assert set(rows) == {1, 2}
    assert rows[1].prompt == "<|user|>\nHi<|end|>\n" and rows[1].n_shared == 1
    for text, mask, answer in ((rows[1].chosen, rows[1].chosen_mask, "Hello é"), (rows[1].rejected, rows[1].rejected_mask, "No")):
        assert [text[m.start : m.end] for m in mask] == [f"{answer}<|end|>\n"]
    assert (rows[2].n_shared, rows[2].chosen, rows[2].rejected_mask) == (1, "", [])
