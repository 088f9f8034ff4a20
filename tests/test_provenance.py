"""Change detection, tallies and the manifest's notion of "latest"."""

import datetime as dt
import hashlib

from gridloss.operators import ingest
from gridloss.sources import catalog, manifest
from tests import landing as L
from tests.helpers import rows

T0 = dt.datetime(2026, 1, 5, 12, 0, 0)
MANIFEST = (
    "seq long, source string, period string, url string, sha256 string, bytes long, rows long, "
    "status string, fetched_at timestamp"
)


def _log(spark, records):
    return spark.createDataFrame(records, MANIFEST)


def _rec(seq, source, period, content: bytes, fetched=T0):
    return (seq, source, period, "u", hashlib.sha256(content).hexdigest(), len(content), content.count(b"\n"), "ok", fetched)


def test_plans_wrap_years_and_may_be_empty(spark):
    months = sorted(r.period for r in catalog.load_plan(spark, L.specs(spark), "2024-01", 3, [L.GEN]).collect())
    assert months == ["2023-11", "2023-12", "2024-01"]
    assert catalog.load_plan(spark, L.specs(spark), "2024-01", 0).count() == 0


def test_load_plan_names_files(spark):
    plan = {(r.source, r.period): r for r in catalog.load_plan(spark, L.specs(spark), "2026-03", 4).collect()}
    assert plan[(L.WIND, "2026-03")].url.endswith("/restricao_coff_eolica_tm/RESTRICAO_COFF_EOLICA_2026_03.csv")
    assert plan[(L.GEN, "2025-12")].url.endswith("GERACAO_USINA-2_2025_12.csv")
    assert plan[(L.WIND, "2026-03")].raw_path == f"raw/{L.WIND}/2026-03.csv"
    assert len(plan) == 12


def test_annual_feed_plans_one_file_per_year(spark):
    specs = L.specs(spark).filter(f"source = '{L.GEN}'").withColumn("cadence", __import__("pyspark.sql.functions", fromlist=["lit"]).lit("annual"))
    plan = rows(catalog.load_plan(spark, specs, "2026-02", 4).select("period", "url").orderBy("period"))
    assert [p for p, _ in plan] == ["2025", "2026"]
    assert plan[0][1].endswith("GERACAO_USINA-2_2025.csv")


def test_unknown_source_is_an_error(spark):
    import pytest

    with pytest.raises(catalog.UnknownSourceError, match="ons.nope"):
        catalog.source_catalog(L.specs(spark), ["ons.nope", L.WIND])
    assert catalog.source_catalog(L.specs(spark), [L.WIND, L.WIND]).count() == 1


def test_change_detection_statuses(spark):
    a, b = b"A\n", b"B\n"
    files = L.files(
        spark,
        [
            L.version(1, L.WIND, "2026-01", 1, a),  # unchanged -> skipped
            L.version(2, L.WIND, "2026-02", 1, a),
            L.version(3, L.WIND, "2026-02", 2, b),  # changed -> ok, latest version counts
            L.version(4, L.SOLAR, "2026-02", 1, a),  # never recorded -> ok
            L.version(5, L.SOLAR, "2026-01", 1, a),  # A -> B -> A: only the latest record counts
        ],
    )
    log = _log(
        spark,
        [
            _rec(1, L.WIND, "2026-01", a),
            _rec(2, L.WIND, "2026-02", a),
            _rec(3, L.SOLAR, "2026-01", a),
            _rec(4, L.SOLAR, "2026-01", b),
        ],
    )
    plan = catalog.load_plan(spark, L.specs(spark), "2026-02", 2, [L.WIND, L.SOLAR])
    got = {(r.source, r.period): (r.status, r.file_id) for r in ingest.change_detection(plan, files, log).collect()}
    assert got == {
        (L.WIND, "2026-01"): ("skipped", 1),
        (L.WIND, "2026-02"): ("ok", 3),
        (L.SOLAR, "2026-02"): ("ok", 4),
        (L.SOLAR, "2026-01"): ("ok", 5),
    }
    forced = {r.status for r in ingest.change_detection(plan, files, log, force=True).collect()}
    assert forced == {"ok"}
    tally = sorted(rows(ingest.ingest_tally(ingest.change_detection(plan, files, log), L.specs(spark))))
    assert tally == sorted([(L.GEN, 0, 0, 0), (L.SOLAR, 2, 0, 0), (L.WIND, 1, 1, 0)])


def test_absent_and_lost_landed_copy(spark):
    a = b"A\n"
    files = L.files(spark, [L.version(1, L.WIND, "2026-01", 1, a)])
    log = _log(spark, [_rec(1, L.WIND, "2026-01", a)])
    plan = catalog.load_plan(spark, L.specs(spark), "2026-02", 2, [L.WIND])
    landed = spark.createDataFrame([], "source string, period string")
    got = {(r.period): r.status for r in ingest.change_detection(plan, files, log, landed=landed).collect()}
    assert got == {"2026-01": "ok", "2026-02": "absent"}


def test_latest_is_last_appended_not_last_fetched(spark):
    a, b, c = b"A\n", b"B\n", b"C\n"
    log = _log(
        spark,
        [
            _rec(7, L.WIND, "2026-01", a, fetched=T0),
            _rec(3, L.WIND, "2026-01", b, fetched=T0 + dt.timedelta(days=9)),  # later fetch, earlier append
            _rec(9, L.WIND, "2026-02", b, fetched=T0),
            _rec(8, L.WIND, "2026-02", c, fetched=T0),  # tie on fetched_at
        ],
    )
    got = {r.period: r.seq for r in manifest.manifest_latest(log).collect()}
    assert got == {"2026-01": 7, "2026-02": 9}
    assert manifest.manifest_latest(log.limit(0)).count() == 0
    summary = manifest.manifest_summary(log).collect()
    assert [r.period for r in summary] == ["2026-01", "2026-02"]


def test_manifest_records_get_fresh_increasing_seq(spark):
    a, b = b"A\n", b"B\nB\n"
    files = L.files(spark, [L.version(1, L.WIND, "2026-01", 1, a), L.version(2, L.WIND, "2026-02", 2, b)])
    log = _log(spark, [_rec(41, L.SOLAR, "2025-01", a)])
    plan = catalog.load_plan(spark, L.specs(spark), "2026-02", 2, [L.WIND])
    decisions = ingest.change_detection(plan, files, log)
    recs = ingest.manifest_records(decisions, plan, files, log, T0).orderBy("seq").collect()
    assert [r.period for r in recs] == ["2026-01", "2026-02"]
    assert all(r.seq > 41 for r in recs) and len({r.seq for r in recs}) == 2
    assert (recs[1].bytes, recs[1].rows, recs[1].status) == (len(b), 2, "ok")
    assert recs[0].url.endswith("RESTRICAO_COFF_EOLICA_2026_01.csv")
