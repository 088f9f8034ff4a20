"""Quality scores, domain mixing and vector search on small made-up rows."""

import tracemalloc

import numpy as np
import pytest
from pyspark.sql import functions as F

from gridloss.llm import mixing
from gridloss.llm.mixing import mix_to_weights
from gridloss.llm.quality import fit_quality, score_quality
from gridloss.llm.vector_search import top_matches
from tests.llm.conftest import prose


@pytest.fixture()
def labelled(documents, spark):
    """Prose, and the same kind of text spoilt with symbols (made up for the test)."""
    rows = [(i, prose(i, 60) if i % 4 else prose(i, 60).replace(" ", "$$$ ")) for i in range(200)]
    labels = spark.createDataFrame([(i, int(i % 4 > 0)) for i, _ in rows], "doc_id long, quality int")
    return documents([*rows, (900, None), (901, ""), (None, "a b")]), labels


def test_quality_is_learned_and_holds_on_unseen_rows(labelled):
    docs, labels = labelled
    model = fit_quality(docs, labels.where("doc_id < 120"))
    scored = score_quality(docs, model)
    assert scored.columns == ["doc_id", "text", "key", "quality_score"] and scored.count() == 203
    unseen = scored.where("doc_id >= 120 and doc_id < 900").collect()
    assert all((r.quality_score > 0.5) == (r.doc_id % 4 > 0) for r in unseen)
    assert all(0 <= r.quality_score <= 1 for r in scored.collect())


def test_quality_without_labels_scores_all_rows_alike(labelled):
    docs, labels = labelled
    for some in (labels.limit(0), labels.where("quality = 1")):
        assert len({r.quality_score for r in score_quality(docs, fit_quality(docs, some)).collect()}) == 1


def test_rates_meet_the_weights(labelled):
    docs, labels = labelled
    domains = labels.select("doc_id", F.when(F.col("quality") == 1, "sound").otherwise("junk").alias("domain"))
    rows = mix_to_weights(docs, domains, {"sound": 0.95, "junk": 0.05}).toPandas()
    words = np.array(rows["posterior"].tolist()) * (rows["n_words"] * rows["rate"]).to_numpy()[:, None]
    assert words.sum(0)[1] / words.sum() == pytest.approx(0.05, abs=0.01)
    assert len(rows) == 203 and (rows["rate"] >= 0).all()
    assert (rows[rows["doc_id"] % 4 > 0].query("doc_id < 200")["copies"] == 1).all()


def test_clean_text_stays_where_unwanted_text_is_rare(documents, spark):
    # Made-up prose; one row in a hundred is spoilt with symbols for the test.
    rows = [(i, prose(i, 60) if i % 100 else prose(i, 20).replace(" ", "$$$ ")) for i in range(1000)]
    domains = spark.createDataFrame([(i, "sound" if i % 100 else "junk") for i, _ in rows], "doc_id long, domain string")
    found = {r.doc_id: r for r in mix_to_weights(documents(rows), domains, {"sound": 0.9, "junk": 0.1}).collect()}
    assert all(r.copies == 1 for r in found.values())


def test_rates_without_rows_or_labels(documents, labelled):
    docs, labels = labelled
    domains = labels.select("doc_id", F.lit("sound").alias("domain"))
    assert mix_to_weights(documents([]), domains).count() == 0
    assert len({round(r.rate, 6) for r in mix_to_weights(docs, domains.limit(0)).collect()}) == 1


def test_search_equals_brute_force(spark):
    rng = np.random.default_rng(3)
    vectors = {i: rng.normal(size=5).round(1) for i in range(700)}
    rows = [(i, [float(x) for x in v], "x") for i, v in vectors.items()]
    odd = [(1000, None, "x"), (1100, [1.0, None, 1.0, 1.0, 1.0], "x"), (1200, [float("nan")] * 5, "x"), (1300, [], "x"),
           (1400, [float("inf")] * 5, "x"), (None, [1.0] * 5, "x"), rows[3]]
    table = spark.createDataFrame(rows + odd, "vec_id long, embedding array<double>, shard string")
    whole = {i: np.floor(1024 * v).astype(int) for i, v in vectors.items()}
    expected = []
    for q in range(0, 700, 100):
        best = sorted((-int(whole[q] @ v), i) for i, v in whole.items() if i != q)[:10]
        expected += [(q, n + 1, i, -s) for n, (s, i) in enumerate(best)]
    assert sorted(map(tuple, top_matches(table, F.col("vec_id") % 100 == 0).collect())) == expected
    assert top_matches(table.limit(0), F.lit(True)).count() == 0
    assert top_matches(table.where("vec_id = 0"), F.lit(True)).count() == 0


def test_fitting_domains_takes_little_more_memory_than_their_inputs():
    rng = np.random.default_rng(3)
    x = rng.random((20_000, 100), np.float32)
    y = (x[:, 0] > 0.5).astype(int)
    tracemalloc.start()
    try:
        model = mixing.DomainModel(("low", "high"), np.zeros(0, np.int64), x, y)
        peak = tracemalloc.get_traced_memory()[1]
    finally:
        tracemalloc.stop()
    assert peak < 2 * x.nbytes
    assert ((model._standard(x) @ model.weights).argmax(1) == y).mean() > 0.95
