"""Documents, insults, cards and labels here are made up for the tests."""

import random

import pytest

from corpus_pipeline import STAGES, run


@pytest.fixture
def corpus(spark, tmp_path):
    random.seed(8)
    text = lambda n, tag: " ".join(f"{tag}{random.randrange(10**6)}" for _ in range(n))
    docs = {i: text(40, "w") for i in range(60)}
    toxic = {100 + i: f"{text(20, 'w')} idiot {text(5, 'w')}" for i in range(30)}
    passage = text(14, "b")
    docs |= toxic
    docs |= {200: docs[3], 201: docs[4] + " end", 202: f"{text(9, 'w')} {passage}", 203: "card 4111 1111 1111 1111 ok", 204: None, 205: ""}
    save = lambda rows, schema, name: spark.createDataFrame(rows, schema).write.parquet(f"{tmp_path}/{name}.parquet")
    rows = [(i, t, "en", "s", len(t or "")) for i, t in docs.items()]
    save(rows, "doc_id long, text string, lang string, source string, n_chars long", "documents")
    save([(i, 1, int(i in toxic)) for i in docs if i < 125], "doc_id long, quality int, toxic int", "labels")
    save([(1, passage)], "item_id long, text string", "benchmark")
    return str(tmp_path)


def test_each_stage_acts_and_keeps_the_rest(spark, corpus):
    docs = spark.read.parquet(f"{corpus}/documents.parquet")
    columns, left = docs.columns, {r.doc_id for r in docs.collect()}
    for (_, stage), gone in zip(STAGES[:-1], [set(range(100, 130)), {200, 201}, {202}, set()]):
        docs = stage(spark, docs, corpus)
        left -= gone
        assert docs.columns == columns
        assert {r.doc_id for r in docs.collect()} == left
    masked = docs.where("doc_id = 203").first()
    assert (masked.text, masked.n_chars) == ("card <card> ok", 14)


def test_rows_that_share_an_id_or_have_none(spark, corpus):
    random.seed(9)
    texts = [" ".join(f"v{random.randrange(10**6)}" for _ in range(30)) for _ in range(3)]
    rows = [(1, texts[0]), (2, texts[0]), (2, texts[1]), (None, texts[2]), (None, texts[2]), (3, None), (3, None)]
    docs = spark.createDataFrame([(i, t, "m") for i, t in rows], "doc_id long, text string, masked string")
    docs.write.parquet(f"{corpus}/shared.parquet")
    docs = spark.read.parquet(f"{corpus}/shared.parquet")
    kept = dict(STAGES)["near duplicates"](spark, docs, corpus)
    assert sorted(r.text or "" for r in kept.collect()) == sorted([*texts, "", ""])
    assert dict(STAGES)["personal data"](spark, kept, corpus).columns == docs.columns


def test_short_benchmark_items_need_a_share_of_the_document(spark, corpus):
    spark.createDataFrame([(1, "Yes"), (2, None)], "item_id long, text string").write.mode("overwrite").parquet(f"{corpus}/benchmark.parquet")
    docs = spark.createDataFrame([(1, "yes"), (2, "I said yes to a walk by the river"), (3, "no")], "doc_id long, text string")
    assert {r.doc_id for r in dict(STAGES)["benchmark passages"](spark, docs, corpus).collect()} == {2, 3}


def test_whole_run(spark, corpus):
    rows = {r.doc_id: r.ids for r in run(spark, corpus).collect()}
    assert len(rows) == 63 and rows[205] == [] and len(rows[0]) > 40
