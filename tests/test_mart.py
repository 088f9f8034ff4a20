"""The plant-month mart on the small hand-worked warehouse, and its failure modes."""

import pytest
from pyspark.errors import PySparkException
from pyspark.sql import functions as F

from gridloss.operators.feeds import NoCurtailmentData, union_sources
from gridloss.operators.marts import MART_COLUMNS, plant_attributes, plant_monthly_mart
from tests import fixtures
from tests.helpers import feed, rows, same_rows


def _mart(spark, with_generation=True):
    wind, solar, gen = fixtures.tables(spark)
    return plant_monthly_mart(union_sources(wind, solar), gen if with_generation else None)


def test_mart_matches_hand_worked_values(spark):
    mart = _mart(spark)
    assert tuple(mart.columns) == MART_COLUMNS
    got = rows(mart.select("id_ons", "source", "month", "curtailed_mwh", "gen_observed_mwh", "generation_mwh", "curtailment_rate"))
    assert sorted(got, key=str) == sorted(fixtures.EXPECTED_MART, key=str)


def test_mart_attributes(spark):
    mart = _mart(spark).filter("id_ons = 'S1'").first()
    assert (mart.ceg, mart.plant_name, mart.subsystem, mart.uf_name) == ("UFV.1", "Sol Um", "SE", "MINAS GERAIS")
    s2 = _mart(spark).filter("id_ons = 'S2'").first()
    assert (s2.subsystem_name, s2.uf) == (None, None)


def test_without_generation_the_column_is_null(spark):
    assert {r.generation_mwh for r in _mart(spark, with_generation=False).collect()} == {None}


def test_without_any_curtailment_feed_the_build_fails(spark):
    with pytest.raises(NoCurtailmentData):
        union_sources(None, None)


def test_one_feed_is_enough(spark):
    wind, _, gen = fixtures.tables(spark)
    mart = plant_monthly_mart(union_sources(wind, None), gen)
    assert {r.source for r in mart.collect()} == {"wind"}


def test_malformed_timestamp_fails_the_build(spark):
    bad = feed(spark, [dict(id_ons="W9", din_instante="2026/03/01 00:30:00", val_geracao="1")])
    with pytest.raises(PySparkException):
        plant_monthly_mart(union_sources(bad, None), None).collect()


def test_null_timestamp_forms_a_null_month(spark):
    f = feed(spark, [dict(id_ons="W9", din_instante=None, val_geracao="4", cod_razaorestricao="ENE", val_geracaoreferencia="6")])
    got = rows(plant_monthly_mart(union_sources(f, None), None).select("month", "curtailed_mwh", "gen_observed_mwh"))
    assert got == [(None, 1.0, 2.0)]


def test_hybrid_plant_in_both_feeds_gets_generation_twice(spark):
    w = feed(spark, [dict(id_ons="H", din_instante="2026-03-01 00:00:00", val_geracao="2")])
    s = feed(spark, [dict(id_ons="H", din_instante="2026-03-01 00:00:00", val_geracao="4")])
    from tests.helpers import generation

    g = generation(spark, [dict(id_ons="H", din_instante="2026-03-01 00:00:00", val_geracao="10")])
    got = rows(plant_monthly_mart(union_sources(w, s), g).select("source", "gen_observed_mwh", "generation_mwh"))
    assert sorted(got) == [("solar", 2.0, 10.0), ("wind", 1.0, 10.0)]


def test_repeats_are_counted_each_time(spark):
    one = dict(id_ons="R", din_instante="2026-03-01 00:00:00", val_geracao="2", val_geracaoreferencia="4", cod_razaorestricao="ENE")
    got = plant_monthly_mart(union_sources(feed(spark, [one, one]), None), None).first()
    assert (got.curtailed_mwh, got.gen_observed_mwh) == (2.0, 2.0)


def test_attributes_pick_non_null_values_and_greatest_ceg(spark):
    recs = [
        dict(id_ons="P", din_instante="2026-03-01 00:00:00", ceg="a.2", nom_usina=None),
        dict(id_ons="P", din_instante="2026-03-01 00:30:00", ceg="A.9", nom_usina="Nome"),
        dict(id_ons="P", din_instante="2026-03-01 01:00:00", ceg=None, nom_usina="NOME "),
    ]
    got = plant_attributes(union_sources(feed(spark, recs), None)).first()
    assert got.ceg == "a.2"  # code-point order: lower case sorts after upper case
    assert got.plant_name in {"Nome", "NOME "}


def test_repartitioning_changes_nothing(spark):
    wind, solar, gen = fixtures.tables(spark)
    base = plant_monthly_mart(union_sources(wind, solar), gen)
    shuffled = plant_monthly_mart(union_sources(wind.repartition(7), solar.repartition(3, "id_ons")), gen.repartition(5))
    assert same_rows(base, shuffled, digits=12)


def test_energy_is_never_negative_and_rate_bounded_for_non_negative_generation(spark):
    recs = [
        dict(id_ons=f"P{i % 5}", din_instante=f"2026-0{1 + i % 3}-01 00:00:00", val_geracao=str(i % 7),
             val_geracaoreferencia=str((i * 3) % 11), val_geracaoreferenciafinal="" if i % 2 else str(i % 4),
             cod_razaorestricao=["ENE", None, "", "CNF"][i % 4])
        for i in range(200)
    ]
    mart = plant_monthly_mart(union_sources(feed(spark, recs), None), None)
    bad = mart.filter((F.col("curtailed_mwh") < 0) | (F.col("curtailment_rate") < 0) | (F.col("curtailment_rate") > 1))
    assert bad.count() == 0


def test_attributes_are_picked_from_distinct_values_without_sorting_samples(spark):
    wind, solar, _ = fixtures.tables(spark)
    plan = plant_attributes(union_sources(wind, solar))._jdf.queryExecution().optimizedPlan().toString()
    assert plan.count("Aggregate [") == 2
