"""Exact results where 32-bit or floating-point numbers would not do."""

import random

import numpy as np
import pytest
from pyspark.sql import functions as F

from gridloss.llm.ngram_join import _multiply
from gridloss.llm.vector_search import top_matches


def test_large_sets_link_at_exactly_the_limit():
    shared, own = 353_274, 19_626 + 1
    a = np.arange(shared + own - 1)
    b = np.concatenate([np.arange(shared), np.arange(10**6, 10**6 + own - 1)])
    exactly = 100 * shared >= 90 * (len(a) + len(b) - shared)
    assert (_multiply([a, b], 90)[1] == 0) == exactly
    assert _multiply([np.arange(360_000), np.arange(400_000)], 90).tolist() == [0, 0]
    assert _multiply([np.arange(359_999), np.arange(400_000)], 90).tolist() == [0, 1]


@pytest.mark.parametrize("largest", [1.0, 3e5])
def test_large_components_are_multiplied_exactly(spark, largest):
    rng = random.Random(4)
    rows = [(i, [rng.uniform(-largest, largest) for _ in range(8)]) for i in range(300)]
    rows += [(300 + i, v) for i, v in rows[:20]]
    whole = {i: [int(np.floor(1024 * x)) for x in v] for i, v in rows}
    expected = set()
    for q in range(0, 320, 100):
        scores = sorted((-sum(x * y for x, y in zip(whole[q], v)), i) for i, v in whole.items() if i != q)
        expected |= {(q, rank, i, -s) for rank, (s, i) in enumerate(scores[:10], 1)}
    table = spark.createDataFrame(rows, "vec_id long, embedding array<double>")
    assert set(map(tuple, top_matches(table, F.col("vec_id") % 100 == 0).collect())) == expected
