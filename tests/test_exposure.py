"""Company shares, revenues and common restrictions on small made-up rows, with hand-worked results."""

import pytest

from gridloss.operators import exposure
from gridloss.operators.feeds import union_sources
from tests.helpers import feed, same_rows

JANUARY = "2025-01-01 00:00:00"


def _row(plant, code=None, name=None, reason="ENE", at=JANUARY, region="NE"):
    """Two of ten MW generated: 1 MWh observed and, with a reason, 4 MWh curtailed."""
    return dict(id_ons=plant, ceg=code, nom_usina=name, cod_razaorestricao=reason, din_instante=at, id_subsistema=region,
                val_geracao="2", val_geracaoreferencia="10")


def test_companies_bear_their_share(spark):
    owners = spark.createDataFrame([("A1", "x", 0.75), ("A1", "y", 0.25), ("B1", "x", 1.0)], "code string, company string, share double")
    rows = [
        _row("P", "a1", "São José"), _row("P", None, "SÃO JOSÉ "), _row("P", "B1", "Two", reason=""),
        # Without a code: one name has two codes, one has none, and a missing name matches nothing.
        _row("Q", "A1", "Both"), _row("Q", "B1", "both"), _row("Q", "", "Both"), _row("Q", "", "Alone"), _row("Q", None, None), _row("Q", "C9", None),
        _row("", "A1", "Both"), _row(None, "A1", "Both"),
    ]
    found = exposure.company_exposure(union_sources(feed(spark, rows), None), owners, 0.5)
    assert same_rows(found, [
        ("x", "2025-01", 2, 3 * 3 + 4.0, 0.75 * 3 + 2, 13 / 17.25), ("y", "2025-01", 2, 3.0, 0.75, 0.8), (None, "2025-01", 1, 16.0, 4.0, 0.8),
    ])


def test_energy_is_valued_at_the_price_of_its_region_and_half_hour(spark):
    prices = spark.createDataFrame(
        [("NE", JANUARY, 100.0), ("NE", "2025-01-01 00:30:00", None), ("S", JANUARY, 7.0)], "id_subsistema string, half_hour string, price double"
    )
    rows = [_row("P", at="2025-01-01 00:29:59"), _row("P", reason=None), _row("P", at="2025-01-01 00:30:00"), _row("P", region="S"),
            _row("P", region="N"), _row("P", at=None), _row("", region="S")]
    assert same_rows(exposure.lost_revenue(union_sources(None, feed(spark, rows)), prices, 0.5), [
        ("P", "solar", "2025-01", 207.0, 428.0, 8.0), ("P", "solar", None, 0.0, 0.0, 4.0),
    ])


@pytest.mark.parametrize("block", [1, 2, 512])
def test_partners_are_those_restricted_at_the_same_times(spark, monkeypatch, block):
    monkeypatch.setattr(exposure, "PLANTS_PER_BLOCK", block)
    at = lambda *hours: [f"2025-01-01 {h:02d}:10:00" for h in hours]
    times = {"A": at(1, 2, 3, 4), "B": at(1, 2), "C": at(3, 4), "D": at(1, 2, 3, 4, 5), "E": at(9), "F": []}
    wind = [_row(p, at=t) for p, all_times in times.items() for t in all_times * 2] + [_row("F", reason="", at=JANUARY), _row("E", at=None)]
    solar = [_row("B", at="2025-01-01 02:29:00")]
    plants = exposure.restricted_half_hours(union_sources(feed(spark, wind), feed(spark, solar)))
    assert same_rows(exposure.shared_restrictions(plants), [
        ("A", 4, "D", 4, 0.8), ("B", 2, "A", 2, 0.5), ("C", 2, "A", 2, 0.5), ("D", 5, "A", 4, 0.8), ("E", 1, None, 0, 0.0),
    ])


def test_no_restrictions_give_no_partners(spark):
    plants = exposure.restricted_half_hours(union_sources(feed(spark, [_row("P", reason="")]), None))
    assert exposure.shared_restrictions(plants).collect() == []
