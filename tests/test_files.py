"""Landed file versions: fingerprints, headers, contracts, parsing and staging choices."""

import hashlib

from gridloss.operators import staging
from gridloss.sources import rawfiles
from tests import landing as L
from tests.helpers import rows

REQ = list(L.CURTAILMENT_REQUIRED)


def _one(spark, content: bytes, source=L.WIND, period="2025-03"):
    return L.files(spark, [L.version(1, source, period, 1, content)])


def test_fingerprint_counts_bytes_and_newlines(spark):
    content = b"a;b\r\nc;d\r\nno newline at end"
    got = rows(rawfiles.file_fingerprint(_one(spark, content)))
    assert got == [(1, hashlib.sha256(content).hexdigest(), len(content), 2)]
    empty = rows(rawfiles.file_fingerprint(_one(spark, b"")))
    assert empty == [(1, hashlib.sha256(b"").hexdigest(), 0, 0)]


def test_header_scan_handles_bom_crlf_quotes_and_padding(spark):
    content = '\ufeff"id_ons"; ceg ;"a;b";"say ""hi"""\r\nx;y;z;w\r\n'.encode("utf-8")
    got = rows(rawfiles.header_scan(_one(spark, content)))
    assert got == [(1, "RESTRICAO_COFF_EOLICA_2025_03", ("id_ons", " ceg ", "a;b", 'say "hi"'))]
    assert rows(rawfiles.header_scan(_one(spark, b""))) == [(1, "RESTRICAO_COFF_EOLICA_2025_03", ())]


def test_contract_is_exact_and_in_order(spark):
    reordered = ";".join(reversed(REQ)) + ";extra"
    padded = ";".join(f" {c} " for c in REQ)
    upper = L.HEADER.replace("ceg", "CEG")
    versions = [
        L.version(1, L.WIND, "2025-01", 1, (reordered + "\n").encode()),
        L.version(2, L.WIND, "2025-02", 1, (padded + "\n").encode()),
        L.version(3, L.WIND, "2025-03", 1, (upper + "\n").encode()),
        L.version(4, L.WIND, "2025-04", 1, b""),
        L.version(5, L.GEN, "2025-04", 1, b"din_instante;id_ons;nom_usina\n"),
    ]
    got = {r[0]: (r[3], r[4]) for r in rows(rawfiles.schema_contract(L.files(spark, versions), L.specs(spark)))}
    assert got[1] == ((), True) and got[2] == ((), True)
    assert got[3] == (("ceg",), False)
    assert got[4] == (tuple(REQ), False)
    assert got[5] == (("val_geracao",), False)


def test_csv_scan_binds_by_name_and_drops_bad_records(spark):
    header = ";".join(reversed(REQ))
    good = ";".join(reversed(["NE", "NORDESTE", "BA", "BAHIA", "U", "P1", "C1", "2025-03-01 00:00:00", "1", "2", "", "ENE"]))
    quoted = good.replace(";U;", ';"U;x ""q""";', 1) if ";U;" in good else good
    short = "NE;BA"
    long = good + ";extra"
    latin = good.replace("BAHIA", "BAH\xcdA")
    content = ("\n".join([header, good, "", short, long, quoted]) + "\n").encode("utf-8") + latin.encode("latin-1") + b"\r\n"
    got = rawfiles.csv_scan(_one(spark, content).select("file_id", "content")).orderBy("line").collect()
    assert [r.line for r in got] == [2, 6, 7]
    first = got[0]
    assert (first.id_ons, first.ceg, first.din_instante, first.val_geracao, first.val_geracaoreferenciafinal) == (
        "P1", "C1", "2025-03-01 00:00:00", "1", None)
    assert got[1].nom_usina == 'U;x "q"'
    assert got[2].nom_estado == "BAH�A"


def test_dropped_records_counts(spark):
    content = L.curtailment_file([L.curtailment_line("P", "2025-03-01 00:00:00", "1", "2"), "too;few", ""])
    got = rows(rawfiles.dropped_records(_one(spark, content)))
    assert got == [(1, L.WIND, "2025-03", 2, 1, 1)]
    header_only = rows(rawfiles.dropped_records(_one(spark, (L.HEADER + "\n").encode())))
    assert header_only == [(1, L.WIND, "2025-03", 0, 0, 0)]


def test_staged_version_is_the_newest_valid_one(spark):
    good = L.curtailment_file([L.curtailment_line("P", "2025-03-01 00:00:00", "1", "2")])
    bad = L.curtailment_file([L.curtailment_line("P", "2025-03-01 00:00:00", "9", "9")], header=L.HEADER.replace("ceg", "CEG"))
    versions = [L.version(1, L.WIND, "2025-03", 1, good), L.version(2, L.WIND, "2025-03", 2, bad)]
    staged = rows(staging.stage_write_rows(L.files(spark, versions), L.specs(spark)).select("file_id", "val_geracao"))
    assert staged == [(1, "1")]
    quarantined = rows(staging.quarantine_files(L.files(spark, versions), L.specs(spark)).select("file_id", "missing", "content"))
    assert quarantined == [(2, ("ceg",), bad)]


def test_stage_tally_and_report(spark):
    good = L.curtailment_file([L.curtailment_line("P", "2025-03-01 00:00:00", "1", "2")] * 3)
    versions = [L.version(1, L.WIND, "2025-03", 1, good), L.version(2, L.WIND, "2025-04", 1, b"")]
    f, s = L.files(spark, versions), L.specs(spark)
    tally = sorted(rows(staging.stage_tally(f, s, staging.stage_write_rows(f, s))))
    assert tally == sorted([(L.GEN, 0, 0, 0), (L.SOLAR, 0, 0, 0), (L.WIND, 1, 1, 3)])
    report = sorted(rows(staging.stage_report(f, s)))
    assert report == [(1, L.WIND, "2025-03", "staged", (), 3), (2, L.WIND, "2025-04", "quarantined", tuple(REQ), None)]


def test_revision_history_detects_reverts(spark):
    a, b = b"A\n", b"B\n"
    versions = [
        L.version(1, L.WIND, "2025-03", 1, a),
        L.version(2, L.WIND, "2025-03", 2, b),
        L.version(3, L.WIND, "2025-03", 3, a),
        L.version(4, L.SOLAR, "2025-03", 1, a),
        L.version(5, L.SOLAR, "2025-03", 2, a),
    ]
    got = {(r[0], r[1]): (r[2], r[3], r[6]) for r in rows(staging.revision_history(L.files(spark, versions)))}
    assert got[(L.WIND, "2025-03")] == (3, 2, True)
    assert got[(L.SOLAR, "2025-03")] == (2, 1, False)


def test_header_drift(spark):
    versions = [
        L.version(1, L.WIND, "2025-03", 1, (L.HEADER + ";ceg\n").encode()),
        L.version(2, L.WIND, "2025-04", 1, (L.HEADER.replace("ceg", "CEG") + "\n").encode()),
        L.version(3, L.WIND, "2025-05", 1, b""),
    ]
    got = {r[1]: (r[2], r[3]) for r in rows(rawfiles.header_drift(L.files(spark, versions), L.specs(spark)))}
    assert got["ceg"] == (1, True) and got["CEG"] == (1, False) and got["dsc_restricao"] == (2, False)
    assert got["id_ons"] == (2, True)
