"""Staging into one folder twice, bytes that stay where they are read, and months of several files."""

import re

import pytest
from pyspark.sql import functions as F

from gridloss.operators import staging
from gridloss.operators.diagnostics import duplicate_samples
from gridloss.plans import jobs
from gridloss.plans import warehouse as W
from gridloss.sources import rawfiles
from gridloss.sources.tables import CURTAILMENT_COLUMNS
from tests import landing as L

JANUARY = L.curtailment_file([L.curtailment_line("P1", "2025-01-03 10:00:00", "10", "30")])
FEBRUARY = L.curtailment_file([L.curtailment_line("P2", "2025-02-03 10:00:00", "1", "3")])
HEADER_ONLY = (L.HEADER + "\n").encode()


def test_a_header_only_version_empties_its_own_month(spark, scratch):
    first = [L.version(1, L.WIND, "2025-01", 1, JANUARY), L.version(2, L.WIND, "2025-02", 1, FEBRUARY)]
    jobs.stage_landed(L.files(spark, first), L.specs(spark), scratch)
    staged = lambda: sorted((r.period, r.file_id) for r in W.read_staging(spark, f"{scratch}/staging").collect())
    assert staged() == [("2025-01", 1), ("2025-02", 2)]
    jobs.stage_landed(L.files(spark, [L.version(3, L.WIND, "2025-01", 2, HEADER_ONLY)]), L.specs(spark), scratch)
    assert staged() == [("2025-02", 2)]


@pytest.mark.parametrize("query", ["csv_scan", "dropped_records", "quarantine_files", "stage_report"])
def test_file_bytes_are_not_shuffled(spark, query):
    files, specs = L.files(spark, [L.version(1, L.WIND, "2025-01", 1, JANUARY)]), L.specs(spark)
    plans = {
        "csv_scan": lambda: rawfiles.csv_scan(rawfiles.valid_files(files, specs)),
        "dropped_records": lambda: rawfiles.dropped_records(rawfiles.valid_files(files, specs)),
        "quarantine_files": lambda: staging.quarantine_files(files, specs),
        "stage_report": lambda: staging.stage_report(files, specs),
    }
    before = spark.conf.get("spark.sql.autoBroadcastJoinThreshold")
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    try:
        plan = plans[query]()._jdf.queryExecution().executedPlan().toString()
    finally:
        spark.conf.set("spark.sql.autoBroadcastJoinThreshold", before)
    lines = plan.splitlines()
    for i, line in enumerate(lines):
        if re.search(r"\bExchange hashpartitioning", line):
            assert "content#" not in lines[i + 1], plan


def test_a_month_may_span_files_and_stays_ordered(spark, scratch):
    rows = spark.range(4000).select(
        *[
            (F.lit("2025-01") if c == "month" else (F.col("id") * 7919 % 4001).cast("double") if c == "curtailed_mwh" else F.lit(None))
            .cast(W.MART_SCHEMA[c].dataType).alias(c)
            for c in W.MART_COLUMNS
        ]
    )
    before = spark.conf.get("spark.sql.adaptive.coalescePartitions.enabled")
    spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")
    try:
        assert W.write_mart(rows, f"{scratch}/mart") == 4000
    finally:
        spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", before)
    stored = W.read_mart(spark, f"{scratch}/mart").select(F.input_file_name().alias("file"), "curtailed_mwh").collect()
    by_file = {}
    for r in stored:
        by_file.setdefault(r.file, []).append(r.curtailed_mwh)
    assert len(by_file) > 1
    energies = [v for _, values in sorted(by_file.items()) for v in values]
    assert energies == sorted(energies, reverse=True)


def test_repeats_tell_null_from_empty_text(spark):
    def sample(note, reason="ENE"):
        known = {"id_ons": "P1", "din_instante": "2025-01-01 00:00:00", "dsc_restricao": note, "cod_razaorestricao": reason, "period": "2025-01"}
        return ("wind", *[known.get(c) for c in CURTAILMENT_COLUMNS])

    rows = [sample(None), sample(""), sample("a"), sample("a"), sample("a"), sample(None, ""), sample(None, "")]
    samples = spark.createDataFrame(rows, ", ".join(f"{c} string" for c in ("source", *CURTAILMENT_COLUMNS)))
    assert [tuple(r) for r in duplicate_samples(samples).collect()] == [("wind", "P1", "2025-01", 3, 2)]
