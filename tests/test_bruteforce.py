"""Queries without a SQL statement, checked against plain-Python versions on the shared tables."""

import csv
import math
import os
from collections import Counter, defaultdict

import pyarrow.parquet as pq
import pytest

from gridloss.plans import jobs
from gridloss.sources.tables import CURTAILMENT_REQUIRED
from tests.conftest import data_dir


@pytest.fixture(scope="module", params=["sf0.01", "odd"])
def root(request):
    return os.path.join(data_dir(), request.param)


def _files(root):
    return pq.read_table(f"{root}/raw_files.parquet").to_pylist()


def _specs(root):
    return {r["source"]: r for r in pq.read_table(f"{root}/dataset_specs.parquet").to_pylist()}


def _fields(line: str) -> list[str]:
    return next(csv.reader([line], delimiter=";", quotechar='"', doublequote=True))


def _lines(content: bytes) -> list[str]:
    text = content.decode("utf-8", errors="replace")
    if text.startswith("\ufeff"):
        text = text[1:]
    return [line[:-1] if line.endswith("\r") else line for line in text.split("\n")]


def _header(content: bytes) -> list[str]:
    return [] if not content else _fields(_lines(content)[0])


def _parse(content: bytes):
    """(records read, kept records as {name: value}) of one file."""
    lines = _lines(content)
    names = [n.strip() for n in _fields(lines[0])]
    read, kept = 0, []
    for number, line in enumerate(lines[1:], start=2):
        if line == "":
            continue
        read += 1
        fields = _fields(line)
        if len(fields) == len(names):
            row = {}
            for name, value in zip(names, fields):
                row.setdefault(name, value)
            kept.append((number, row))
    return read, kept


def _missing(spec, content):
    names = {n.strip() for n in _header(content)}
    return [c for c in spec["required_columns"] if c not in names]


def test_header_scan(spark, root):
    got = {r.file_id: list(r.header) for r in jobs.header_scan(spark, root).collect()}
    assert got == {f["file_id"]: _header(f["content"]) for f in _files(root)}


def test_schema_contract(spark, root):
    specs = _specs(root)
    got = {r.file_id: (list(r.missing), r.valid) for r in jobs.schema_contract(spark, root).collect()}
    expected = {}
    for f in _files(root):
        missing = _missing(specs[f["source"]], f["content"])
        expected[f["file_id"]] = (missing, not missing)
    assert got == expected


def test_csv_scan_and_dropped_records(spark, root):
    specs = _specs(root)
    expected_rows, expected_counts = set(), {}
    for f in _files(root):
        if _missing(specs[f["source"]], f["content"]):
            continue
        read, kept = _parse(f["content"])
        expected_counts[f["file_id"]] = (read, len(kept), read - len(kept))
        for number, row in kept:
            values = tuple((row.get(c) or None) for c in CURTAILMENT_REQUIRED)
            expected_rows.add((f["file_id"], number) + values)
    got_rows = {tuple(r) for r in jobs.csv_scan(spark, root).collect()}
    assert got_rows == expected_rows
    got_counts = {r.file_id: (r.records, r.kept, r.dropped) for r in jobs.dropped_records(spark, root).collect()}
    assert got_counts == expected_counts


def test_header_drift(spark, root):
    specs = _specs(root)
    counts = Counter()
    for f in _files(root):
        for name in {n.strip() for n in _header(f["content"])}:
            counts[(f["source"], name)] += 1
    expected = {(s, n): (c, n in specs[s]["required_columns"]) for (s, n), c in counts.items()}
    got = {(r.source, r.name): (r.files, r.required) for r in jobs.header_drift(spark, root).collect()}
    assert got == expected


def test_stage_write_takes_the_newest_valid_version(spark, root):
    specs = _specs(root)
    newest = {}
    for f in _files(root):
        if _missing(specs[f["source"]], f["content"]):
            continue
        key = (f["source"], f["period"])
        if key not in newest or (f["landed_at"], f["file_id"]) > (newest[key]["landed_at"], newest[key]["file_id"]):
            newest[key] = f
    expected = set()
    for (source, period), f in newest.items():
        for number, row in _parse(f["content"])[1]:
            expected.add((source, period, f["file_id"], number) + tuple((row.get(c) or None) for c in CURTAILMENT_REQUIRED))
    got = {tuple(r) for r in jobs.stage_write(spark, root).collect()}
    assert got == expected
    tally = {r.source: (r.staged_files, r.quarantined_files, r.staged_rows) for r in jobs.stage_tally(spark, root).collect()}
    for source in specs:
        versions = [f for f in _files(root) if f["source"] == source]
        valid = sum(1 for f in versions if not _missing(specs[source], f["content"]))
        rows = sum(1 for r in expected if r[0] == source)
        assert tally[source] == (valid, len(versions) - valid, rows)


def test_quarantine_keeps_bytes(spark, root):
    specs = _specs(root)
    expected = {f["file_id"]: f["content"] for f in _files(root) if _missing(specs[f["source"]], f["content"])}
    got = {r.file_id: bytes(r.content) for r in jobs.quarantine_files(spark, root).collect()}
    assert got == expected


def test_rate_quantiles_are_within_the_rank_tolerance(spark, root):
    mart = jobs.plant_monthly_mart(spark, root).collect()
    groups = defaultdict(list)
    for r in mart:
        if r.curtailment_rate is not None:
            groups[(r.source, r.month)].append(r.curtailment_rate)
    got = {(r.source, r.month): r for r in jobs.approx_rate_quantiles(spark, root).collect()}
    assert set(got) == set(groups)
    for key, rates in groups.items():
        rates.sort()
        n = len(rates)
        row = got[key]
        assert row.n == n
        for q, value in ((0.5, row.p50), (0.9, row.p90), (0.99, row.p99)):
            target = math.ceil(q * n)
            ranks = [i + 1 for i, v in enumerate(rates) if v == value]
            assert ranks and min(abs(rank - target) for rank in ranks) <= 0.01 * n + 1e-9


def test_distinct_plants_estimate_is_within_five_percent(spark, root):
    exact = defaultdict(set)
    for name, source in (("curtailment_wind", "wind"), ("curtailment_solar", "solar")):
        for r in pq.read_table(f"{root}/{name}.parquet", columns=["id_ons", "din_instante"]).to_pylist():
            if r["id_ons"]:
                month = r["din_instante"][:7] if r["din_instante"] else None
                exact[(source, month)].add(r["id_ons"])
    got = {(r.source, r.month): r.plants for r in jobs.approx_distinct_plants(spark, root).collect()}
    assert set(got) == set(exact)
    for key, ids in exact.items():
        assert abs(got[key] - len(ids)) <= 0.05 * len(ids)
