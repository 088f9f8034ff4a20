"""The number rule against a plain-Python reading and the SQL statement, on generated text."""

import re

import duckdb
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from gridloss.functions import num
from gridloss.operators import sqltext

PIECES = ["0", "1", "7", "12", "3.5", ".", ",", "-", "+", "e", "E", " ", "\t", "n/d", "NaN", "inf", "x", "1e400", "_", "d"]

FINITE = re.compile(r"\s*([+-]?(?:[0-9]+\.?[0-9]*|\.[0-9]+)(?:[eE][+-]?[0-9]+)?)\s*")


def reading(text):
    """Plain-Python reading of the rule: a finite decimal number, or None."""
    if text is None:
        return None
    m = FINITE.fullmatch(text)
    if not m:
        return None
    value = float(m.group(1))
    return value if value not in (float("inf"), float("-inf")) else None


texts = st.lists(st.lists(st.sampled_from(PIECES), min_size=0, max_size=5).map("".join), min_size=50, max_size=200)


@settings(max_examples=15, deadline=None)
@given(texts)
def test_number_rule_matches_plain_python_and_sql(spark, values):
    df = spark.createDataFrame([(v,) for v in values], "x string")
    got = [r[0] for r in df.select(num("x")).collect()]
    assert got == [reading(v) for v in values]
    con = duckdb.connect()
    con.execute("CREATE TABLE t (i INTEGER, x VARCHAR)")
    con.executemany("INSERT INTO t VALUES (?, ?)", list(enumerate(values)))
    sql_values = [r[0] for r in con.execute(f"SELECT {sqltext.num('x')} FROM t ORDER BY i").fetchall()]
    assert sql_values == got
    exact = [None if r[0] is None else float(r[0]) for r in df.select(num("x", exact=True)).collect()]
    assert all(e is None or g is not None and abs(e - g) <= 1e-6 * max(1.0, abs(g)) for e, g in zip(exact, got))


def test_blank_and_null(spark):
    df = spark.createDataFrame([(None,), ("",), ("   ",)], "x string")
    assert [r[0] for r in df.select(num(F.col("x"))).collect()] == [None, None, None]
