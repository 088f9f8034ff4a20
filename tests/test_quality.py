"""The six mart checks: one change at a time to the hand-worked mart."""

import pytest
from pyspark.sql import functions as F

from gridloss.operators.feeds import union_sources
from gridloss.operators.marts import plant_monthly_mart
from gridloss.operators.quality import CHECK_NAMES, DataQualityError, quality_checks, quality_gate
from tests import fixtures


def _mart(spark):
    wind, solar, gen = fixtures.tables(spark)
    return plant_monthly_mart(union_sources(wind, solar), gen)


def _observed(mart):
    return {r.name: (r.ok, r.observed, r.detail) for r in quality_checks(mart).collect()}


def _change(mart, column, value):
    first = (F.col("id_ons") == "S1") & (F.col("month") == "2026-03")
    return mart.withColumn(column, F.when(first, F.lit(value)).otherwise(F.col(column)))


def test_clean_mart_passes_every_check(spark):
    got = _observed(_mart(spark))
    assert list(got) == list(CHECK_NAMES)
    assert all(ok for ok, _, _ in got.values())
    assert got["non_empty"] == (True, 5, "5 rows")
    assert quality_gate(_mart(spark)).count() == 6


@pytest.mark.parametrize(
    "column, value, failing, detail",
    [
        ("curtailment_rate", 1.3333, "rate_in_0_1", "1 rows out of range"),
        ("curtailment_rate", -0.1, "rate_in_0_1", "1 rows out of range"),
        ("curtailed_mwh", -1.0, "curtailed_non_negative", "1 negative rows"),
        ("id_ons", None, "id_ons_present", "1 null ids"),
        ("id_ons", "", "id_ons_present", "1 null ids"),
        ("month", "2026-3", "month_format", "1 malformed months"),
        ("month", "x2026-031", "month_format", "1 malformed months"),
        ("month", "2026-03\n", "month_format", "1 malformed months"),
        ("source", "hydro", "source_valid", "1 invalid sources"),
    ],
)
def test_one_violation_fails_one_check(spark, column, value, failing, detail):
    cast = dict(curtailment_rate="double", curtailed_mwh="double").get(column, "string")
    mart = _change(_mart(spark), column, F.lit(value).cast(cast))
    got = _observed(mart)
    assert {n for n, (ok, _, _) in got.items() if not ok} == {failing}
    assert got[failing][2] == detail
    with pytest.raises(DataQualityError, match=failing):
        quality_gate(mart)


@pytest.mark.parametrize("column, value", [("month", "2026-13"), ("month", None), ("source", None), ("curtailed_mwh", None), ("curtailment_rate", None)])
def test_nulls_and_odd_months_pass(spark, column, value):
    cast = "double" if column in ("curtailed_mwh", "curtailment_rate") else "string"
    got = _observed(_change(_mart(spark), column, F.lit(value).cast(cast)))
    assert all(ok for ok, _, _ in got.values())


def test_empty_mart_fails_only_non_empty(spark):
    got = _observed(_mart(spark).limit(0))
    assert {n for n, (ok, _, _) in got.items() if not ok} == {"non_empty"}


def test_gate_names_every_failure(spark):
    mart = _change(_change(_mart(spark), "source", "hydro"), "curtailed_mwh", F.lit(-1.0))
    with pytest.raises(DataQualityError) as err:
        quality_gate(mart)
    assert "curtailed_non_negative" in str(err.value) and "source_valid" in str(err.value)


def test_missing_mart_is_an_error():
    with pytest.raises(DataQualityError):
        quality_gate(None)


def test_checks_scan_the_mart_once(spark, scratch):
    path = f"{scratch}/mart"
    _mart(spark).write.parquet(path)
    plan = quality_checks(spark.read.parquet(path))._jdf.queryExecution().executedPlan().toString()
    assert plan.count("FileScan parquet") == 1
