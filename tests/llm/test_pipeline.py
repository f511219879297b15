"""The stages from raw documents to packed sequences, each and together."""

from __future__ import annotations

import random

import pytest
from pyspark.sql import functions as F

import corpus_pipeline

SCHEMA = "doc_id long, text string, lang string, source string, token struct<n: int>"
BOILERPLATE = "Subscribe to our weekly letter for more stories like this one."
LETTERS = "etaoinshrdlu"


def _prose(draw, words=60):
    # Made-up words, so that only copies are alike.
    return " ".join("".join(draw.choices(LETTERS, k=draw.randint(3, 8))) for _ in range(words))


def _rows():
    draw = random.Random(3)
    rows = [(i, f"{_prose(draw)}\n{BOILERPLATE}", "en", f"site{i % 3}", (i,)) for i in range(60)]
    near = rows[7][1].replace("\n", " and\n")
    return [*rows, rows[5], rows[5], (60, near, None, None, None),  # repeated rows, a near copy
            (None, _prose(draw), "en", "site1", None), (None, _prose(draw), "xx", "site1", None),
            (61, None, "en", "site1", None), (62, "", "en", "site1", None), (63, " \n ", None, "site1", None),
            (64, "\n".join([BOILERPLATE]), "en", "site2", None), (64, BOILERPLATE, "en", "site2", None)]


@pytest.fixture(scope="module")
def docs(spark):
    return spark.createDataFrame(_rows(), SCHEMA).cache()


def _stage(name):
    return dict(corpus_pipeline.STAGES)[name]


def test_good_documents_pass_the_rules(spark, docs):
    kept = _stage("quality rules")(spark, docs, "")
    assert kept.columns == docs.columns
    ids = [r.doc_id for r in kept.collect()]
    assert set(range(60)) <= set(ids) and not {61, 62, 63} & set(ids) and ids.count(5) == 3


def test_documents_of_shared_lines_alone_go(spark, docs):
    extra = spark.createDataFrame([(99, BOILERPLATE, "en", "site1", None)], SCHEMA)
    kept = _stage("line dedup")(spark, docs.unionByName(extra), "")
    texts = {r.doc_id: r.text for r in kept.where("doc_id is not null").collect()}
    assert kept.columns == docs.columns
    assert set(texts) == {*range(61), 99}
    assert [i for i, text in texts.items() if BOILERPLATE in text] == [99]


def test_one_near_copy_stays(spark, docs):
    kept = _stage("near duplicates")(spark, docs.where("length(trim(text)) > 100"), "")
    ids = [r.doc_id for r in kept.collect()]
    assert kept.columns == docs.columns
    assert ids.count(5) == 1 and ids.count(7) + ids.count(60) == 1 and ids.count(None) == 2
    assert len(ids) == 62


def test_mixing_returns_whole_rows(spark, docs):
    kept = _stage("mixing")(spark, docs, "")
    assert kept.columns == docs.columns
    assert kept.count() > 0 and kept.exceptAll(docs).count() == 0


def test_all_stages_together(spark, docs, scratch):
    folder = f"{scratch}/documents_to_pack"
    docs.write.parquet(f"{folder}/documents.parquet")
    pieces = corpus_pipeline.run(spark, folder)
    assert pieces.count() > 0
    assert pieces.groupBy("sequence_id").agg(F.sum("length").alias("n")).where("n > 4096").count() == 0
    assert pieces.where("length < 2").count() == 0  # no document is a lone end token
    assert pieces.where("doc_id is not null").groupBy("doc_id", "piece").count().where("count > 1").count() == 0


def test_an_empty_table_gives_no_sequences(spark, docs, scratch):
    folder = f"{scratch}/no_documents"
    docs.limit(0).write.parquet(f"{folder}/documents.parquet")
    assert corpus_pipeline.run(spark, folder).count() == 0
