"""Gaps, runs and revisions on small made-up rows, with hand-worked results."""

from pyspark.sql import functions as F

from gridloss.operators.audits import revision_impact
from gridloss.operators.feeds import union_sources
from gridloss.operators.timeline import curtailment_streaks, sample_gaps
from gridloss.plans import jobs
from tests import landing as L
from tests.helpers import feed, generation, same_rows


def _samples(spark, rows):
    return union_sources(feed(spark, [{"id_ons": p, "din_instante": t, "cod_razaorestricao": r} for p, t, r in rows]), None)


def test_gaps_are_found_within_and_across_months(spark):
    times = ["2025-01-31 22:00:00", "2025-01-31 22:30:00", "2025-01-31 22:30:00", "2025-02-01 01:10:00", "2025-04-01 01:40:00", None]
    rows = [("P", t, "") for t in reversed(times)] + [("Q", "2025-01-01 00:00:00", "ENE"), ("", times[0], ""), (None, times[0], "")]
    assert same_rows(sample_gaps(_samples(spark, rows)), [
        ("wind", "P", "2025-01-31 23:00:00", "2025-02-01 01:10:00", 5),
        ("wind", "P", "2025-02-01 01:40:00", "2025-04-01 01:40:00", 59 * 48),
    ])


def test_runs_end_at_gaps_at_free_half_hours_and_at_the_month(spark):
    flagged = ["2025-01-05 00:00:00", "2025-01-05 00:45:00", "2025-01-05 01:00:00", "2025-01-07 00:00:00", "2025-01-31 23:30:00",
               "2025-02-01 00:00:00", "2025-02-01 00:30:00", "2025-02-03 10:00:00", "2025-02-03 10:30:00"]
    rows = [("P", t, "ENE") for t in flagged] * 2 + [("P", "2025-01-05 00:10:00", ""), ("P", "2025-01-05 01:30:00", None), ("Q", flagged[0], "")]
    assert same_rows(curtailment_streaks(_samples(spark, rows)), [
        ("P", "wind", "2025-01", 3, "2025-01-05 00:00:00"), ("P", "wind", "2025-02", 2, "2025-02-01 00:00:00"), ("Q", "wind", "2025-01", 0, None),
    ])


def test_revisions_count_records_and_energies(spark):
    a, b, c = (L.curtailment_line("P", f"2025-01-01 0{i}:00:00", str(i), "10") for i in range(3))
    header = L.HEADER.split(";")
    turned = "\r\n".join(";".join(reversed(x.split(";"))) for x in (";".join(header), b, a, a)).encode()
    versions = [
        L.version(1, L.WIND, "2025-01", 1, L.curtailment_file([a, a, b])), L.version(2, L.WIND, "2025-01", 2, b""),
        L.version(3, L.WIND, "2025-01", 3, turned), L.version(4, L.WIND, "2025-01", 4, L.curtailment_file([a, c, c])),
        L.version(5, L.WIND, "2025-01", 5, L.curtailment_file([])), L.version(6, L.WIND, "2025-02", 1, L.curtailment_file([a])),
    ]
    found = revision_impact(L.files(spark, versions), L.specs(spark), F.lit(0.5))
    assert same_rows(found, [
        (L.WIND, "2025-01", 3, 1, 0, 0, 14.5, 14.5, 0.5, 0.5), (L.WIND, "2025-01", 4, 3, 2, 2, 14.5, 13.0, 0.5, 2.0),
        (L.WIND, "2025-01", 5, 4, 0, 3, 13.0, 0.0, 2.0, 0.0),
    ])


def test_a_new_warehouse_has_a_mart_after_each_feed(spark, scratch):
    row = {"id_ons": "P", "din_instante": "2025-01-01 00:00:00", "val_geracao": "4", "val_geracaoreferencia": "10", "cod_razaorestricao": "ENE"}
    L.specs(spark).write.parquet(f"{scratch}/dataset_specs.parquet")
    for name in ("wind", "solar"):
        feed(spark, [row]).write.parquet(f"{scratch}/curtailment_{name}.parquet")
    generation(spark, [row]).write.parquet(f"{scratch}/generation_hourly.parquet")
    found = jobs.bootstrap_warehouse(spark, scratch).select("step", "source", "curtailed_mwh", "generation_mwh")
    assert same_rows(found, [
        (1, "solar", 3.0, None), (2, "solar", 3.0, None), (2, "wind", 3.0, None), (3, "solar", 3.0, 4.0), (3, "wind", 3.0, 4.0),
    ])
