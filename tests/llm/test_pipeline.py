"""The stages of a training corpus on planted rows."""

import os

import pytest

import corpus_pipeline
from tests.llm.conftest import prose


def _text(i: int) -> str:
    """Made-up prose; some rows are spoilt with symbols or made-up insults for the test."""
    if i % 50 == 7:
        return prose(i, 60).replace(" ", "$$$ ")
    if i % 100 == 3:
        return " ".join(f"{w} blasted nitwit" for w in prose(i, 30).split())
    return prose(i, 60)


@pytest.fixture()
def folder(spark, documents, scratch):
    rows = [(i, _text(i)) for i in range(1000)]
    documents(rows).write.parquet(f"{scratch}/documents.parquet")
    labels = [(i, int(i % 50 != 7), int(i % 100 == 3)) for i, _ in rows]
    spark.createDataFrame(labels, "doc_id long, quality int, toxic int").write.parquet(f"{scratch}/labels.parquet")
    items = [(1, prose(5000, 30))]
    spark.createDataFrame(items, "item_id long, text string").write.parquet(f"{scratch}/benchmark.parquet")
    return scratch


def test_clean_documents_survive_all_stages_and_toxic_ones_do_not(spark, folder):
    if "TOKENIZER_DIR" not in os.environ:
        raise RuntimeError("set TOKENIZER_DIR to the folder that holds the tokenizer files")
    kept = {r.doc_id for r in corpus_pipeline.run(spark, folder).collect()}
    assert kept >= {i for i in range(1000) if i % 50 != 7 and i % 100 != 3}
    assert not any(i % 100 == 3 for i in kept)


def test_low_quality_goes_where_it_is_commoner_than_among_the_labels(spark, documents, folder):
    # Of the labelled rows one in fifty is spoilt; of these made-up ones, every second.
    more = [(i, prose(i, 60).replace(" ", "$$$ ") if i % 2 else prose(i, 60)) for i in range(2000, 2400)]
    docs = documents([*((i, _text(i)) for i in range(1000)), *more])
    kept = {r.doc_id for r in corpus_pipeline.keep_quality(spark, docs, folder).collect()}
    assert kept == {i for i in range(1000) if i % 50 != 7} | set(range(2000, 2400, 2))
