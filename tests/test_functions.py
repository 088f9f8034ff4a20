"""Row-level rules: numbers, the curtailment formula, months, rounding and CSV fields."""

import pytest
from pyspark.errors import PySparkException
from pyspark.sql import functions as F

from gridloss.functions import (
    curtailed_energy,
    interval_energy,
    month_bucket,
    num,
    reference_power,
    rnd,
    split_fields,
)

FORMULA = "g string, ref string, fin string, reason string"


def _curtailed(spark, rows, exact=False):
    df = spark.createDataFrame(rows, FORMULA)
    expr = curtailed_energy(0.5, "g", "ref", "fin", "reason", exact=exact)
    return [float(r[0]) for r in df.select(expr).collect()]


def test_energy_counts_flagged_gaps_only(spark):
    rows = [
        ("7.5", "12", None, "REL"),  # 4.5 MW short of the provisional reference
        ("7.5", "12", "9", "PAR"),  # 1.5 MW short of the final one
        ("13", "12", None, "REL"),  # above the reference
        ("0", "12", "12", None),  # standing still without an order
    ]
    assert _curtailed(spark, rows) == [2.25, 0.75, 0.0, 0.0]
    assert sum(_curtailed(spark, rows, exact=True)) == 3.0


def test_rate_case(spark):
    df = spark.createDataFrame([("3", "9", "12", "CNF")], FORMULA)
    c, o = df.select(curtailed_energy(0.5, "g", "ref", "fin", "reason"), interval_energy("g", 0.5)).first()
    assert (c, o) == (4.5, 1.5)
    assert c / (o + c) == pytest.approx(0.75)


@pytest.mark.parametrize(
    "g, ref, fin, reason, expected",
    [
        ("10", "30", "0", "ENE", 0.0),  # a zero final reference still wins
        ("10", "30", "n/d", "ENE", 10.0),  # an unparseable final falls back
        (None, "30", "", "REL", 15.0),  # missing generation counts as 0
        ("10", "", "", "PAR", 0.0),  # no reference at all
        ("10,5", "30", "", "ENE", 15.0),  # a decimal comma is unparseable
        ("10", "30", "", " ", 10.0),  # a blank reason flags the row
        ("10", "30", "", "XYZ", 10.0),  # so does an unknown code
        ("-10", "30", "", "ENE", 20.0),  # negative generation widens the gap
        ("NaN", "30", "", "ENE", 15.0),  # NaN is not a number here
        ("10", "1e400", "", "ENE", 0.0),  # an infinite reference is unparseable
    ],
)
def test_formula_edge_cases(spark, g, ref, fin, reason, expected):
    assert _curtailed(spark, [(g, ref, fin, reason)]) == [expected]
    assert _curtailed(spark, [(g, ref, fin, reason)], exact=True) == [expected]


@pytest.mark.parametrize(
    "text, expected",
    [
        ("12.5", 12.5),
        (" 7 ", 7.0),
        ("-0.001", -0.001),
        ("+3", 3.0),
        ("1e3", 1000.0),
        (".5", 0.5),
        ("5.", 5.0),
        ("", None),
        ("n/d", None),
        ("1,5", None),
        ("NaN", None),
        ("Infinity", None),
        ("1d", None),
        ("0x1p3", None),
        ("1_000", None),
        (None, None),
    ],
)
def test_number_rule(spark, text, expected):
    df = spark.createDataFrame([(text,)], "x string")
    got, exact = df.select(num("x"), num("x", exact=True)).first()
    assert got == expected
    assert (float(exact) if exact is not None else None) == expected


def test_reference_power_prefers_final(spark):
    df = spark.createDataFrame([("5", "9"), ("", "9"), ("x", ""), ("0", "9")], "fin string, ref string")
    assert [r[0] for r in df.select(reference_power("fin", "ref")).collect()] == [5.0, 9.0, 0.0, 0.0]


def test_month_bucket(spark):
    df = spark.createDataFrame([("2025-03-31 23:30:00",), (None,)], "t string")
    assert [r[0] for r in df.select(month_bucket("t")).collect()] == ["2025-03", None]


@pytest.mark.parametrize("bad", ["2025-03", "2025/03/01 00:30:00", "", "2025-13-01 00:00:00", "junk"])
def test_month_bucket_rejects_malformed(spark, bad):
    df = spark.createDataFrame([(bad,)], "t string")
    with pytest.raises(PySparkException):
        df.select(month_bucket("t")).collect()


def test_rounding_is_half_away_from_zero_on_the_stored_double(spark):
    df = spark.createDataFrame([(1.005,), (2.5,), (-2.5,), (0.125,), (None,)], "x double")
    got = [tuple(r) for r in df.select(rnd("x", 2), rnd("x", 0)).collect()]
    assert got == [(1.0, 1.0), (2.5, 3.0), (-2.5, -3.0), (0.13, 0.0), (None, None)]


@pytest.mark.parametrize(
    "line, fields",
    [
        ("a;b;c", ["a", "b", "c"]),
        ("a;;c;", ["a", "", "c", ""]),
        ('"x";"y;z"', ["x", "y;z"]),
        ('1;"Ordem ""manual""; revisar"', ["1", 'Ordem "manual"; revisar']),
        (" a ; b ", [" a ", " b "]),
        ("", [""]),
    ],
)
def test_split_fields(spark, line, fields):
    df = spark.createDataFrame([(line,)], "s string")
    assert df.select(split_fields(F.col("s"))).first()[0] == fields
