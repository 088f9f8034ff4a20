"""Raw-zone files: written byte by byte, read in parts, staged by their feed's catalog entry."""

import hashlib
import os

from pyspark.sql import DataFrameWriter
from pyspark.sql import functions as F

from gridloss.plans.restage import restage_report, stage_raw_zone
from gridloss.sources.rawzone import fingerprint_files, fixed_splits, list_files, numbered_lines, write_files
from gridloss.sources.tables import CURTAILMENT_REQUIRED
from tests.landing import GEN, SOLAR, WIND, curtailment_file, curtailment_line, generation_file, specs


def _land(spark, root, contents):
    rows = [(f"raw/{path}.csv", bytearray(c) if c is not None else None) for path, c in contents.items()]
    write_files(spark.createDataFrame(rows, "raw_path string, content binary"), root)


def test_files_keep_their_bytes(spark, scratch):
    contents = {"a/1": b"", "a/2": b"no end", "b/1": bytes(range(256)) * 50, "b/2": b"\r\n\n"}
    _land(spark, scratch, {"a/1": b"an earlier version"})
    _land(spark, scratch, contents)
    found = {f"{s}/{n}"[:-4]: open(f"{scratch}/raw/{s}/{n}", "rb").read() for s in "ab" for n in os.listdir(f"{scratch}/raw/{s}") if n[0] != "."}
    assert found == contents
    listed = list_files(spark, scratch)
    assert {(r.source, r.period, r.raw_path) for r in listed.collect()} == {(*p.split("/"), f"raw/{p}.csv") for p in contents}
    prints = listed.join(fingerprint_files(listed), "path").collect()
    assert {f"{r.source}/{r.period}": (r.sha256, r.bytes, r.rows, bytes(r.head)) for r in prints} == {
        p: (hashlib.sha256(c).hexdigest(), len(c), c.count(b"\n"), c.split(b"\n")[0]) for p, c in contents.items()
    }
    assert list_files(spark, f"{scratch}/missing").count() == 0


def test_line_numbers_hold_over_the_parts_of_a_file(spark, scratch):
    lines = {p: [f"{p} {i} {'x' * (i % 97)}" for i in range(n)] for p, n in {"a/1": 9000, "b/1": 4000, "b/2": 3}.items()}
    _land(spark, scratch, {p: "\r\n".join(t).encode() for p, t in lines.items()})
    name = "spark.sql.files.maxPartitionBytes"
    before = spark.conf.get(name)
    spark.conf.set(name, "50000")
    try:
        with fixed_splits(spark):
            found = numbered_lines(spark, scratch, f"{scratch}/blocks")
            assert found.select(F.spark_partition_id()).distinct().count() > 5
            rows = {(r.path.split("/raw/")[1][:-4], r.line): r.text for r in found.collect()}
    finally:
        spark.conf.set(name, before)
    assert rows == {(p, i): t for p, texts in lines.items() for i, t in enumerate(texts, 1)}


def test_feeds_are_staged_by_their_own_catalog_entry(spark, scratch):
    comma = ["ceg", *[c for c in CURTAILMENT_REQUIRED if c != "ceg"]]
    record = {c: f"{c}, \"x\"; é" for c in comma}
    quote = lambda t: '"' + t.replace('"', '""') + '"'
    entry = specs(spark).where(F.col("source") == WIND).withColumns(
        {"source": F.lit("yearly"), "cadence": F.lit("annual"), "delimiter": F.lit(",")}
    )
    wind = [curtailment_line("W1", "2025-01-01 00:00:00", "1", "2"), "too;few", "", curtailment_line("W2", "bad time", "", "2", "")]
    _land(spark, scratch, {
        f"{WIND}/2025-01": curtailment_file(wind, newline="\r\n"), f"{SOLAR}/2025-01": b"", f"{SOLAR}/2025-02": curtailment_file([]),
        f"{GEN}/2025-01": generation_file(["2025-01-01 00:00:00;G1;Usina;5"]), f"{GEN}/2025-02": b"wrong;header\n1;2\n",
        "yearly/2024": "\n".join([",".join(comma), ",".join(map(quote, record.values())), "," * 11]).encode(),
    })
    staged = stage_raw_zone(spark, scratch, specs(spark).unionByName(entry))
    report = {(r.source, r.period): (r.status, r.rows, len(r.missing)) for r in restage_report(staged).collect()}
    assert report == {
        (WIND, "2025-01"): ("staged", 2, 0), (SOLAR, "2025-01"): ("quarantined", None, 12), (SOLAR, "2025-02"): ("staged", 0, 0),
        (GEN, "2025-01"): ("staged", 1, 0), (GEN, "2025-02"): ("quarantined", None, 4), ("yearly", "2024"): ("staged", 2, 0),
    }
    yearly = {r.line: r.asDict() for r in staged.rows.where("source = 'yearly'").collect()}
    assert yearly[2] == {"source": "yearly", "period": "2024", "line": 2} | record
    assert set(yearly[3].values()) == {"yearly", "2024", 3, None}
    assert [(r.source, r.line, r.text) for r in staged.rejected.collect()] == [(WIND, 3, "too;few")]


def test_archives_are_staged_by_month(spark, scratch):
    times = ["2023-01-31 23:30:00", "2023-02-01 00:00:00", "2023-02-30 00:00:00", "2023-02-01"]
    _land(spark, scratch, {f"{WIND}/2023": curtailment_file([curtailment_line("W1", t, "1", "2") for t in times])})
    staged = stage_raw_zone(spark, scratch, specs(spark), by_month=True)
    assert sorted((r.period, r.line) for r in staged.rows.collect()) == [("2023-01", 2), ("2023-02", 3)]
    assert sorted(r.line for r in staged.rejected.collect()) == [4, 5]


def test_lines_are_parsed_in_one_pass(spark, scratch, monkeypatch):
    written, write = [], DataFrameWriter.parquet
    monkeypatch.setattr(DataFrameWriter, "parquet", lambda self, path: written.append(os.path.basename(path)) or write(self, path))
    _land(spark, scratch, {f"{WIND}/2026-01": curtailment_file([curtailment_line("W1", "2026-01-01 00:00:00", "1", "2"), "too;few"])})
    staged = stage_raw_zone(spark, scratch, specs(spark))
    assert written == ["checked", "blocks", "staging"]
    assert ([r.line for r in staged.rows.collect()], [r.line for r in staged.rejected.collect()]) == ([2], [3])
