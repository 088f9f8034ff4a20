"""Report rollups and the report document on the hand-worked warehouse."""

import datetime as dt
import json
import os
from gridloss.operators.feeds import flagged_intervals, union_sources
from gridloss.operators.marts import plant_monthly_mart
from gridloss.plans.warehouse import MART_SCHEMA, write_report
from tests import fixtures
from tests.helpers import rows

CLOCK = dt.datetime(2026, 4, 2, 9, 30, tzinfo=dt.timezone.utc)


def _inputs(spark):
    wind, solar, gen = fixtures.tables(spark)
    samples = union_sources(wind, solar)
    return plant_monthly_mart(samples, gen), flagged_intervals(samples)


def test_mart_write_replaces_every_older_month(spark, scratch):
    from gridloss.plans.warehouse import read_mart, write_mart

    mart, _ = _inputs(spark)
    path = f"{scratch}/mart"
    assert write_mart(mart, path) == 5
    newer = mart.filter("month = '2026-03'").limit(2)
    assert write_mart(newer, path) == 2
    assert {r.month for r in read_mart(spark, path).collect()} == {"2026-03"}
    assert read_mart(spark, path).columns == list(mart.columns)
