"""Physical plans: no Python in the hot path, pruning and pushdown reach the scans."""

import os

from gridloss.plans import jobs
from gridloss.plans.inputs import Inputs
from tests.conftest import data_dir


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def test_mart_runs_without_python(spark):
    plan = _plan(Inputs(spark, os.path.join(data_dir(), "sf0.001")).mart)
    for python_node in ("BatchEvalPython", "ArrowEvalPython", "FlatMapGroupsInPandas", "MapInPandas"):
        assert python_node not in plan
    # The fact rows are first reduced by a hash aggregation keyed on the raw attributes.
    first = [line for line in plan.splitlines() if "partial_sum(curtailed" in line][-1]
    assert "HashAggregate" in first and "nom_usina" in first


def test_scans_read_only_needed_columns(spark):
    plan = _plan(jobs.reason_breakdown(spark, os.path.join(data_dir(), "sf0.001")))
    assert "dsc_restricao" not in plan and "nom_usina" not in plan
    assert "IsNotNull(cod_razaorestricao)" in plan


def test_monthly_top_k_limits_rows_before_the_shuffle(spark):
    df = jobs.top_plants_by_month(spark, os.path.join(data_dir(), "sf0.001"))
    plan = _plan(df)
    below = plan.split("Exchange hashpartitioning(month")[1]
    assert "WindowGroupLimit" in below


def test_absent_feed_scans_as_no_rows(spark, scratch):
    assert jobs.staging_scan(spark, scratch).count() == 0
    assert jobs.staging_scan(spark, scratch).columns[-1] == "period"


def test_mart_filter_reaches_the_scan(spark):
    plan = _plan(Inputs(spark, os.path.join(data_dir(), "sf0.001")).mart)
    scans = [line for line in plan.splitlines() if "FileScan parquet" in line and "curtailment" in line]
    assert scans and all("PushedFilters: [IsNotNull(id_ons), Not(EqualTo(id_ons,))]" in s for s in scans)
    assert all("dsc_restricao" not in s for s in scans)
