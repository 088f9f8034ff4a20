"""Values and warehouses at the edge: long fields, extreme numbers, ties and absent feeds."""

import pytest
from pyspark.sql import functions as F

from gridloss.functions.delimited import split_fields
from gridloss.functions.energy import percent
from gridloss.operators.feeds import NoCurtailmentData, flagged_intervals, union_sources
from gridloss.operators.marts import curtailment_monthly, plant_monthly_mart
from gridloss.plans import jobs
from tests.helpers import feed

WHEN = "2025-03-01 00:00:00"


def _fields(spark, line):
    return spark.createDataFrame([(line,)], "line string").select(split_fields(F.col("line"))).first()[0]


def test_long_quoted_fields_are_split(spark):
    assert _fields(spark, 'a;"' + "x;" * 50_000 + '";b') == ["a", "x;" * 50_000, "b"]
    assert _fields(spark, '"' + '""' * 50_000 + '";b') == ['"' * 50_000, "b"]


def test_an_unclosed_quote_runs_to_the_end_of_the_line(spark):
    assert _fields(spark, 'a;"b;c') == ["a", '"b;c']


def test_very_large_and_small_numbers_count_in_sums(spark):
    rows = [{"id_ons": "P", "din_instante": WHEN, "val_geracao": v} for v in ("2e12", "0.0000004")]
    observed = curtailment_monthly(union_sources(feed(spark, rows), None)).first()["gen_observed_mwh"]
    assert float(observed) == pytest.approx(1e12 + 2e-7, abs=1e-9) and str(observed).rstrip("0").endswith(".0000002")


def test_percentages_round_ties_up(spark):
    rates = spark.createDataFrame([(0.0055,), (0.0295,), (0.0515,), (None,)], "rate double")
    assert [r[0] for r in rates.select(percent("rate")).collect()] == [0.6, 3.0, 5.2, None]


def _warehouse(spark, folder, *names):
    row = {"id_ons": "P", "din_instante": WHEN, "val_geracao": "4", "val_geracaoreferencia": "10", "cod_razaorestricao": "ENE"}
    spark.createDataFrame(
        [("w", "wind", 0.5), ("s", "solar", 0.5), ("g", None, 1.0)], "source string, source_label string, interval_hours double"
    ).select(
        "source", F.col("source").alias("folder"), F.col("source").alias("file_prefix"), F.lit("monthly").alias("cadence"),
        F.lit(";").alias("delimiter"), "source_label", "interval_hours", F.array(F.lit("id_ons")).alias("required_columns"),
        F.lit("").alias("base_url"),
    ).write.parquet(f"{folder}/dataset_specs.parquet")
    for name in names:
        feed(spark, [row]).write.parquet(f"{folder}/{name}.parquet")
    return folder


@pytest.mark.parametrize("feed_name, source", [("curtailment_wind", "wind"), ("curtailment_solar", "solar")])
def test_the_mart_is_built_from_the_feeds_that_exist(spark, scratch, feed_name, source):
    row = jobs.plant_monthly_mart(spark, _warehouse(spark, scratch, feed_name)).collect()
    assert [(r.source, r.curtailed_mwh, r.gen_observed_mwh, r.generation_mwh, r.curtailment_rate) for r in row] == [
        (source, 3.0, 2.0, None, 0.6)
    ]


def test_without_curtailment_feeds_the_mart_says_so(spark, scratch):
    with pytest.raises(NoCurtailmentData):
        jobs.plant_monthly_mart(spark, _warehouse(spark, scratch))
