"""The pipeline from documents to a mixture, stage by stage."""

import random

import pytest

import corpus_pipeline
from quotestar.sources.workspace import new_work_dir

WORDS = {"en": "the a of and to in is that it was for on are with as his they at be this".split(),
         "de": "der die und in den von zu das mit sich des auf für ist im dem nicht ein eine als".split()}


def _text(rng, lang, n=60):
    return " ".join(f"{rng.choice(WORDS[lang])} {rng.choice('bcdfgklmnprst')}{rng.choice('aeiou')}{rng.randrange(10**6)}" for _ in range(n))


@pytest.fixture()
def folder(spark, documents):
    """Makes a folder with the tables of the pipeline."""
    def make(rows, items, labels):
        path = new_work_dir(spark, "corpus")
        documents(rows).write.parquet(f"{path}/documents.parquet")
        spark.createDataFrame(items, "item_id bigint, text string").write.parquet(f"{path}/benchmark.parquet")
        spark.createDataFrame(labels, "doc_id bigint, quality int, toxic int").write.parquet(f"{path}/labels.parquet")
        return path
    return make


def _corpus():
    rng = random.Random(4)
    rows = [(i, _text(rng, lang), lang, f"s{i % 5}") for i in range(60) for lang in ["en" if i % 3 else "de"]]
    item = _text(rng, "en", 15)
    # The credential is made up for the test.
    rows += [(100, rows[1][1] + " end", "en", "s1"), (101, _text(rng, "en") + " " + item, "en", "s2"),
             (102, _text(rng, "en") + " password = abcd1234efgh", "en", "s3"), (103, "1234 !!", "en", "s1"), (104, None, None, None)]
    return rows, [(1, item)], [(i, i % 2, 0) for i in range(60)]


def test_every_stage_takes_effect_and_texts_come_out(spark, folder):
    rows, items, labels = _corpus()
    result = corpus_pipeline.run(spark, folder(rows, items, labels))
    kept = {r["doc_id"]: r for r in result.collect()}
    assert set(kept) == {*range(60), 102}
    assert "abcd1234efgh" not in kept[102]["text"] and kept[7]["text"] == rows[7][1] and kept[7]["spans"] == "kept"
    assert all(r["rate"] >= 0 for r in kept.values())


def test_unlabelled_and_empty_corpora_pass_through(spark, folder):
    rows, items, labels = _corpus()
    unlabelled = folder([(i, text, None, source) for i, text, _, source in rows], items, [])
    assert {r["doc_id"] for r in corpus_pipeline.run(spark, unlabelled).collect()} == {*range(60), 102, 103, 104}
    empty = spark.read.parquet(f"{unlabelled}/documents.parquet").limit(0)
    for _, stage in corpus_pipeline.STAGES:
        empty = stage(spark, empty, unlabelled)
    assert empty.count() == 0 and empty.columns[-1] == "rate"
