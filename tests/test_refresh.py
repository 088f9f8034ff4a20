"""The refresh run: arrival order, reruns, restarts, revisions, quarantine and the gate."""

import datetime as dt
from pathlib import Path

import pytest
from pyspark.sql import functions as F

from gridloss.operators.feeds import union_sources
from gridloss.operators.marts import plant_monthly_mart
from gridloss.operators.quality import DataQualityError
from gridloss.operators.staging import stage_write_rows
from gridloss.plans import warehouse as W
from gridloss.sources.manifest import append_manifest, read_manifest
from tests import landing as L
from tests.helpers import same_rows

CLOCK = dt.datetime(2026, 3, 1, 8, 0, 0, tzinfo=dt.timezone.utc)


def _w(plant, ts, g, ref, reason="ENE"):
    return L.curtailment_line(plant, ts, g, ref, reason)


W01 = L.curtailment_file([_w("P1", "2025-01-03 10:00:00", "10", "30"), _w("P1", "2025-01-03 10:30:00", "5", "9", ""), _w("P2", "2025-01-04 00:00:00", "7", "8", "CNF")])
W01_BAD = L.curtailment_file([_w("P1", "2025-01-03 10:00:00", "99", "99")], header=L.HEADER.replace("ceg", "CEG"))
S01 = L.curtailment_file([_w("S1", "2025-01-05 12:00:00", "20", "60")])
S01_EMPTY = (L.HEADER + "\n").encode()
G01 = L.generation_file(["2025-01-03 10:00:00;P1;Usina P1;12", "2025-01-04 00:00:00;P2;Usina P2;n/d"])
W02 = L.curtailment_file([_w("P1", "2025-02-01 00:00:00", "1", "4", "REL")], newline="\r\n")
W03 = L.curtailment_file([_w("P1", "2025-03-01 00:00:00", "3", "3"), _w("P2", "2025-02-28 23:30:00", "0", "6", "PAR")])

VERSIONS = [
    (1, L.WIND, "2025-01", W01),
    (2, L.SOLAR, "2025-01", S01),
    (3, L.GEN, "2025-01", G01),
    (4, L.WIND, "2025-02", W02),
    (5, L.WIND, "2025-01", W01_BAD),  # quarantined; the staged January rows stay
    (6, L.WIND, "2025-02", W02),  # republished unchanged: skipped
    (7, L.SOLAR, "2025-01", S01_EMPTY),  # header only: January solar becomes empty
    (8, L.WIND, "2025-01", W01),  # reverted to the first content: landed again
    (9, L.WIND, "2025-03", W03),  # carries a late February sample
    (10, L.GEN, "2025-02", b""),  # zero bytes: quarantined
]


def _landing(spark, upto=None):
    versions = [L.version(i, s, p, i, c) for i, s, p, c in VERSIONS if upto is None or i <= upto]
    return L.files(spark, versions)


def _refresh(spark, wh, landing, clock=CLOCK, **kw):
    return W.refresh(spark, wh, landing, L.specs(spark), end="2025-03", months=3, clock=clock, **kw)


def _manifest(spark, wh):
    return sorted((r.source, r.period, r.sha256, r.file_id) for r in read_manifest(spark, wh.manifest).collect())


def _expected_mart(spark):
    staged = stage_write_rows(_landing(spark), L.specs(spark))

    def feed(source):
        return staged.filter(F.col("source") == source)

    return plant_monthly_mart(union_sources(feed(L.WIND), feed(L.SOLAR)), feed(L.GEN))


@pytest.fixture()
def wh(scratch):
    return W.Warehouse(f"{scratch}/warehouse")


def test_refresh_publishes_the_mart_of_the_staged_versions(spark, wh):
    got = _refresh(spark, wh, _landing(spark))
    assert same_rows(got, _expected_mart(spark))
    assert {r.source for r in got.collect()} == {"wind"}  # January solar was emptied
    assert same_rows(W.published_mart(spark, wh), got)
    report = W.published_report(spark, wh).first()
    assert report.unit == "GWh" and report.range.end == "2025-03"
    quarantined = sorted(r.file_id for r in spark.read.parquet(wh.quarantine).collect())
    assert quarantined == [5, 10]
    assert Path(f"{wh.root}/raw/{L.WIND}/2025-01.csv").read_bytes() == W01


def test_one_batch_equals_one_run_per_arrival(spark, scratch):
    one = W.Warehouse(f"{scratch}/batch")
    each = W.Warehouse(f"{scratch}/each")
    batch = _refresh(spark, one, _landing(spark))
    for i, _, _, _ in VERSIONS:
        result = _refresh(spark, each, _landing(spark, upto=i), clock=CLOCK + dt.timedelta(minutes=i))
    assert same_rows(batch, result)
    assert _manifest(spark, one) == _manifest(spark, each)
    # Version 6 repeats version 4 and is skipped; every other version is recorded once.
    assert sorted(fid for *_, fid in _manifest(spark, one)) == [1, 2, 3, 4, 5, 7, 8, 9, 10]
    seqs = [r.seq for r in read_manifest(spark, one.manifest).orderBy("landed_at").collect()]
    assert seqs == sorted(seqs) and len(set(seqs)) == len(seqs)


def _files(wh):
    return sorted(str(p) for p in Path(wh.root).rglob("*"))


def test_rerun_without_new_versions_writes_nothing(spark, wh):
    first = _refresh(spark, wh, _landing(spark))
    before = (_manifest(spark, wh), W.published_runs(spark, wh).count())
    files = _files(wh)
    again = _refresh(spark, wh, _landing(spark), clock=CLOCK + dt.timedelta(days=1))
    assert (_manifest(spark, wh), W.published_runs(spark, wh).count()) == before
    assert same_rows(first, again)
    assert _files(wh) == files


@pytest.fixture(scope="module")
def uninterrupted(spark, tmp_path_factory):
    clean = W.Warehouse(str(tmp_path_factory.mktemp("clean")))
    mart = _refresh(spark, clean, _landing(spark)).collect()
    return mart, _manifest(spark, clean)


@pytest.mark.parametrize("step", W.STEPS)
def test_restart_after_any_step_ends_as_one_run(spark, scratch, step, uninterrupted):
    expected, manifest_rows = uninterrupted
    wh = W.Warehouse(f"{scratch}/stopped")
    with pytest.raises(W.RefreshStopped):
        _refresh(spark, wh, _landing(spark), stop_after=step)
    got = _refresh(spark, wh, _landing(spark))
    assert same_rows(got, expected)
    assert _manifest(spark, wh) == manifest_rows
    assert sorted(r.file_id for r in spark.read.parquet(wh.quarantine).collect()) == [5, 10]


def _earlier_log(spark):
    rows = [(i, L.WIND, f"2024-{i:02d}", f"{L.BASE}/{i}", "00", 10, 1, "ok", CLOCK) for i in range(1, 12)]
    return spark.createDataFrame(rows, "seq long, source string, period string, url string, sha256 string, bytes long, rows long, status string, fetched_at timestamp")


def test_leftovers_of_killed_writes_do_not_count(spark, scratch, uninterrupted):
    expected, manifest_rows = uninterrupted
    wh = W.Warehouse(f"{scratch}/killed")
    for folder in ("raw", "staging", "quarantine", "manifest", "skipped", "published", "marts", "reports", "runs"):
        Path(wh.path(folder), "_temporary", "0").mkdir(parents=True)
    got = _refresh(spark, wh, _landing(spark), seed_manifest=_earlier_log(spark))
    assert same_rows(got, expected)
    log = read_manifest(spark, wh.manifest)
    assert log.where("file_id is null").count() == 11
    assert log.where("file_id is not null").count() == len(manifest_rows)


def test_half_written_earlier_records_are_completed(spark, scratch):
    wh = W.Warehouse(f"{scratch}/seed")
    append_manifest(_earlier_log(spark).where("seq < 5"), wh.manifest)
    _refresh(spark, wh, _landing(spark, upto=2), seed_manifest=_earlier_log(spark))
    log = read_manifest(spark, wh.manifest).where("file_id is null")
    assert sorted(r.seq for r in log.collect()) == list(range(1, 12))


def test_forced_run_started_again_records_nothing_twice(spark, wh):
    _refresh(spark, wh, _landing(spark))
    later = CLOCK + dt.timedelta(days=2)
    with pytest.raises(W.RefreshStopped):
        _refresh(spark, wh, _landing(spark), clock=later, force=True, stop_after="manifest")
    before = _manifest(spark, wh)
    _refresh(spark, wh, _landing(spark), clock=later, force=True)
    assert _manifest(spark, wh) == before
    assert W.latest_publication(spark, wh).published_at is not None


def test_stopped_run_keeps_the_previous_report(spark, wh):
    _refresh(spark, wh, _landing(spark, upto=4))
    before = W.latest_publication(spark, wh)
    with pytest.raises(W.RefreshStopped):
        _refresh(spark, wh, _landing(spark), clock=CLOCK + dt.timedelta(hours=1), stop_after="report")
    assert W.latest_publication(spark, wh).token == before.token


@pytest.mark.parametrize("cut", [2, 5, 8])
def test_incremental_refresh_equals_a_full_rebuild(spark, scratch, cut):
    wh = W.Warehouse(f"{scratch}/inc")
    _refresh(spark, wh, _landing(spark, upto=cut))
    got = _refresh(spark, wh, _landing(spark), clock=CLOCK + dt.timedelta(hours=1))
    assert same_rows(got, _expected_mart(spark))


def test_only_pairs_with_new_valid_versions_are_restaged(spark, wh):
    _refresh(spark, wh, _landing(spark, upto=4))
    jvm = spark.sparkContext._jvm
    fs = jvm.org.apache.hadoop.fs.Path(wh.staging).getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())

    def stamp(source, period):
        p = jvm.org.apache.hadoop.fs.Path(f"{wh.staging}/source={source}/period={period}")
        return sorted((s.getPath().getName(), s.getModificationTime()) for s in fs.listStatus(p))

    feb = stamp(L.WIND, "2025-02")
    _refresh(spark, wh, _landing(spark, upto=9), clock=CLOCK + dt.timedelta(hours=1))
    assert stamp(L.WIND, "2025-02") == feb


def test_failed_gate_keeps_the_previous_publication(spark, wh):
    first = _refresh(spark, wh, _landing(spark, upto=4))
    # Negative generation on a flagged sample pushes the rate above 1.
    bad = L.curtailment_file([_w("P9", "2025-03-02 00:00:00", "-10", "30")])
    landing = _landing(spark, upto=4).union(L.files(spark, [L.version(11, L.WIND, "2025-03", 20, bad)]))
    with pytest.raises(DataQualityError, match="rate_in_0_1"):
        _refresh(spark, wh, landing, clock=CLOCK + dt.timedelta(hours=2))
    assert same_rows(W.published_mart(spark, wh), first)


def test_forced_rerun_lands_every_newest_version_again(spark, wh):
    _refresh(spark, wh, _landing(spark))
    before = read_manifest(spark, wh.manifest).count()
    _refresh(spark, wh, _landing(spark), clock=CLOCK + dt.timedelta(days=2), force=True)
    log = read_manifest(spark, wh.manifest)
    forced = sorted(r.file_id for r in log.filter(F.col("fetched_at") == F.lit(CLOCK + dt.timedelta(days=2))).collect())
    newest = {}
    for i, source, period, _ in VERSIONS:
        newest[(source, period)] = i
    assert forced == sorted(newest.values())
    assert log.count() == before + len(newest)


def test_a_refresh_sums_up_only_the_feed_months_that_changed(spark, wh):
    _refresh(spark, wh, _landing(spark, upto=7))
    before = {p: p.stat().st_mtime_ns for p in Path(wh.root, "sums").rglob("*.parquet")}
    result = _refresh(spark, wh, _landing(spark, upto=8), clock=CLOCK + dt.timedelta(days=1))
    after = {p: p.stat().st_mtime_ns for p in Path(wh.root, "sums").rglob("*.parquet")}
    assert {p.parent.name for p in after.keys() - before.keys()} == {"period=2025-01"}
    assert all(before[p] == t for p, t in after.items() if p in before) and before.keys() & after.keys()
    assert same_rows(result, _refresh(spark, W.Warehouse(f"{wh.root}/new"), _landing(spark, upto=8)))
