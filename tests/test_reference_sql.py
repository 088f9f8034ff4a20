"""Each query against the SQL statement that states its result, on the shared tables.

The statements run in DuckDB over views named after the tables; the queries run in
Spark over the same Parquet files.  Doubles are compared to 6 decimals.
"""

import os

import duckdb
import pytest

from gridloss.plans import jobs
from tests.conftest import data_dir
from tests.helpers import same_rows

TABLES = ("curtailment_wind", "curtailment_solar", "generation_hourly", "raw_files", "manifest_log", "dataset_specs", "code_labels",
          "curtailment_history")

QUERIES = [
    "interval_energy", "reference_fallback", "curtailed_energy", "month_bucket", "valid_plant_filter",
    "flagged_intervals", "union_sources", "label_codes", "reason_breakdown", "reason_totals",
    "duplicate_samples", "late_samples", "reason_monthly_breakdown", "approx_distinct_plants",
    "source_catalog", "load_plan", "file_fingerprint", "manifest_latest", "manifest_summary",
    "change_detection", "ingest_tally", "revision_history", "hourly_profile",
    "sample_gaps", "curtailment_streaks", "plant_dimension", "staged_quality", "plant_availability", "provenance_audit",
    "shared_restrictions",
]


@pytest.fixture(scope="module", params=["sf0.01", "odd"])
def tables(request):
    root = os.path.join(data_dir(), request.param)
    con = duckdb.connect()
    for t in TABLES:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{root}/{t}.parquet')")
    yield root, con
    con.close()


@pytest.mark.parametrize("name", QUERIES)
def test_query_matches_its_sql(spark, tables, name):
    root, con = tables
    got = getattr(jobs, name)(spark, root)
    expected = con.execute(getattr(jobs, f"{name.upper()}_SQL")).fetchall()
    assert same_rows(got, expected)
