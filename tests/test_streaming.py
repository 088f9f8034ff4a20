"""Streaming jobs end equal to their batch counterparts, across stops and restarts."""
from gridloss.operators.feeds import flagged_intervals, union_sources
from gridloss.operators.marts import plant_monthly_mart
from gridloss.sources.manifest import manifest_latest
from gridloss.streaming import marts as streams
from tests import fixtures
from tests.helpers import feed, same_rows


def _arrive(df, folder, n):
    df.repartition(n).write.mode("append").parquet(folder)


def test_stream_mart_survives_a_restart_and_late_rows(spark, scratch):
    wind, solar, gen = fixtures.tables(spark)
    first, second = wind.filter("din_instante < '2026-03-01 00:30:00'"), wind.filter("din_instante >= '2026-03-01 00:30:00'")
    _arrive(first, f"{scratch}/wind", 2)
    _arrive(solar, f"{scratch}/solar", 1)
    streams.stream_plant_monthly(spark, f"{scratch}/wind", f"{scratch}/solar", gen, f"{scratch}/work")
    # More rows arrive, including a late one for February and a repeat of an old sample.
    late = feed(spark, [dict(fixtures.WIND[0], din_instante="2026-02-27 10:00:00")])
    _arrive(second.unionByName(late).unionByName(first.limit(1)), f"{scratch}/wind", 3)
    got = streams.stream_plant_monthly(spark, f"{scratch}/wind", f"{scratch}/solar", gen, f"{scratch}/work")
    all_wind = wind.unionByName(late).unionByName(first.limit(1))
    assert same_rows(got, plant_monthly_mart(union_sources(all_wind, solar), gen))


def test_stream_manifest_latest_ignores_arrival_order(spark, scratch):
    schema = "seq long, source string, period string, url string, sha256 string, bytes long, rows long, status string, fetched_at timestamp"
    recs = [(s, "w", "2026-0%d" % (1 + s % 2), "u", f"h{s}", s, s, "ok", None) for s in (5, 1, 9, 3, 8, 2)]
    log = spark.createDataFrame(recs, schema)
    _arrive(log.filter("seq >= 5"), f"{scratch}/m", 2)
    streams.stream_manifest_latest(spark, f"{scratch}/m", f"{scratch}/work")
    _arrive(log.filter("seq < 5"), f"{scratch}/m", 2)
    got = streams.stream_manifest_latest(spark, f"{scratch}/m", f"{scratch}/work")
    expected = manifest_latest(log).select(*got.columns)
    assert same_rows(got, expected)


def test_a_call_reads_only_the_batches_since_the_last_snapshot(spark, scratch):
    def batch(number, *updates):
        rows = spark.createDataFrame([(*u, number) for u in updates], "code string, mwh double, epoch long")
        rows.write.mode("overwrite").parquet(f"{scratch}/updates/epoch={number}")

    newest = lambda: streams._newest(spark, scratch, ["code"])
    batch(0, ("A", 1.0), (None, 2.0))
    batch(1, ("A", 3.0))
    assert same_rows(newest(), [("A", 3.0), (None, 2.0)])
    # Made up for the test: an old batch that would show if it were read again.
    batch(0, ("old", 9.0))
    assert same_rows(newest(), [("A", 3.0), (None, 2.0)])
    batch(9, ("B", 4.0), ("A", 5.0))
    batch(10, ("B", 6.0))
    assert same_rows(newest(), [("A", 5.0), ("B", 6.0), (None, 2.0)])


def test_many_small_files_are_taken_together(spark, scratch):
    wind, solar, _ = fixtures.tables(spark)
    _arrive(wind, f"{scratch}/wind", 6)
    _arrive(solar, f"{scratch}/solar", 4)
    got = streams.stream_plant_monthly(spark, f"{scratch}/wind", f"{scratch}/solar", None, f"{scratch}/work")
    assert same_rows(got, plant_monthly_mart(union_sources(wind, solar), None))
    assert len(streams._numbered(spark, f"{scratch}/work/updates", "epoch=")) == 1


def test_small_manifest_files_are_taken_together(spark, scratch):
    recs = [(s, "w", f"2026-0{s}", "u", f"h{s}", s, s, "ok", None) for s in range(1, 7)]
    schema = "seq long, source string, period string, url string, sha256 string, bytes long, rows long, status string, fetched_at timestamp"
    _arrive(spark.createDataFrame(recs, schema), f"{scratch}/m", 5)
    assert streams.stream_manifest_latest(spark, f"{scratch}/m", f"{scratch}/work").count() == 6
    assert len(streams._numbered(spark, f"{scratch}/work/updates", "epoch=")) == 1
