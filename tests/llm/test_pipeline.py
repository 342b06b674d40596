"""Stages of the corpus pipeline on rows with repeated and missing ids; all texts are made up for the tests."""

import corpus_pipeline
from civicpulse.llm import common

SCHEMA = "doc_id long, text string, lang string"


def test_columns_named_like_results_are_kept(spark, data_dir, scratch):
    docs = spark.read.parquet(f"{data_dir}/sf0.001/documents.parquet")
    named = docs.selectExpr("*", "'a' as row", "'b' as score", "'c' as lang_pred", "'d' as doc", "'e' as spans")
    spark.read.parquet(f"{data_dir}/sf0.001/benchmark.parquet").write.parquet(f"{scratch}/benchmark.parquet")
    for _, stage in corpus_pipeline.STAGES[:-1]:
        plain, own = (stage(spark, d, scratch) for d in (docs, named))
        assert own.columns == named.columns
        assert sorted(map(tuple, plain.collect()), key=repr) == sorted((tuple(r)[:-5] for r in own.collect()), key=repr)
        assert own.select("row", "score", "lang_pred", "doc", "spans").distinct().collect() == [("a", "b", "c", "d", "e")]


def test_marked_values(spark, monkeypatch):
    for bits in (1 << 15, 1 << 27):
        monkeypatch.setattr(common, "MARKS", bits)
        rows = spark.range(3000).selectExpr("struct(id, if(id % 7 = 0, null, string(id)) as s) as row")
        keys = rows.where("row.id < 300")
        marked = {r.row.id for r in rows.where(common.marked_by(keys, "row")(rows["row"])).collect()}
        assert set(range(300)) <= marked and len(marked) < 500
        assert rows.where(common.marked_by(keys.limit(0), "row")(rows["row"])).count() == 0


def text(name, n=40):
    return " ".join(f"{name}{i}" for i in range(n))


def kept(stage, spark, rows, folder=""):
    docs = spark.createDataFrame([(k, t, "en") for k, t in rows], SCHEMA)
    got = stage(spark, docs, folder)
    assert got.columns == docs.columns
    return sorted(((r.doc_id, r.text) for r in got.collect()), key=repr)


def test_one_row_of_each_group_stays(spark):
    a, b, c, d, e = map(text, "abcde")
    rows = [(1, a), (1, a), (1, a), (2, a + " more"), (None, a), (3, b), (3, c), (4, c), (2, c + " more"), (None, d), (None, d), (None, d + " more"), (None, e), (5, None), (5, None), (6, "")]
    once = [(1, a), (3, b), (2, c + " more"), (None, e), (5, None), (6, "")]
    got = kept(corpus_pipeline.near_duplicates, spark, rows)
    own = [r for r in got if r[1] and r[1].startswith("d0")]
    assert len(own) == 1 and sorted(once + own, key=repr) == got


def test_contaminated_rows_go_alone(spark, scratch):
    spark.createDataFrame([("q", text("q", 12))], "item_id string, text string").write.parquet(f"{scratch}/benchmark.parquet")
    leak = f"{text('a')} {text('q', 12)}"
    rows = [(1, leak), (1, text("b")), (None, leak), (None, text("c")), (2, None)]
    assert kept(corpus_pipeline.decontaminate, spark, rows, scratch) == sorted([rows[1], rows[3], rows[4]], key=repr)
