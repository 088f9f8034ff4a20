"""Restriction reasons by grid region, on hand-worked samples."""

import pytest

from gridloss.operators.diagnostics import reason_share_by_region


def test_shares_of_a_region_and_month(spark):
    columns = "id_subsistema string, din_instante string, cod_razaorestricao string, val_geracao string, val_geracaoreferencia string, val_geracaoreferenciafinal string"
    samples = spark.createDataFrame(
        [
            ("NE", "2026-01-01 00:00:00", "ENE", "10", "40", None),
            ("NE", "2026-01-01 00:30:00", "CNF", "10", "20", None),
            ("NE", "2026-02-01 00:00:00", "CNF", "10", "10", None),
            ("NE", "2026-01-01 01:00:00", "", "0", "90", None),
            ("ne", "2026-01-01 00:00:00", "ENE", "0", "8", None),
        ],
        columns,
    )
    labels = spark.createDataFrame([("subsystem", "NE", "Northeast"), ("reason", "ne", "no region")], "kind string, code string, label string")
    found = {tuple(r)[:4]: tuple(r)[4:] for r in reason_share_by_region(samples, labels, 0.5).collect()}
    assert found == {
        ("NE", "Northeast", "2026-01", "ENE"): pytest.approx((0.015, 0.75)),
        ("NE", "Northeast", "2026-01", "CNF"): pytest.approx((0.005, 0.25)),
        ("NE", "Northeast", "2026-02", "CNF"): (0.0, None),
        ("ne", "ne", "2026-01", "ENE"): pytest.approx((0.004, 1.0)),
    }
