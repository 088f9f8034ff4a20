"""The warehouse on storage, and the refresh run that keeps it current.

Layout under one root folder:

``raw/``         landed files, one per (source, period): the bytes of the last landed version
``staging/``     staged string rows, partitioned by source and period
``sums/``        energies of each staged feed-month, summed by plant, month and reason
``quarantine/``  versions that broke their contract, with their bytes
``manifest/``    the append-only provenance log (JSON lines)
``skipped/``     append-only log of versions found unchanged, so that no run hashes them again
``marts/``       one plant-month mart per run, partitioned by month
``reports/``     one report document per run (JSON)
``published/``   append-only log of published (mart, report) pairs; the newest wins
``runs/``        per-run decision tables

A refresh lands, stages and quarantines the versions that arrived since the last
run, sums up their feed-months anew and appends their provenance.  The mart comes from
the sums of all feed-months (a sample's month can differ from its file's period), so that
unchanged samples are not read again.  It is gated and only then published.  Every write is
either a replacement of exactly the partitions it owns or an append guarded against
repeats, so a run stopped at any point can simply be started again.  What a killed write
left behind holds no committed rows: folders are read by schema, never judged by being there.
"""

from __future__ import annotations

import datetime as dt
import hashlib
import uuid
from collections.abc import Iterable
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from gridloss.operators import ingest, quality, reports
from gridloss.operators.feeds import union_sources
from gridloss.operators.marts import MART_COLUMNS, add_up, generation_monthly, mart_of_sums, sample_sums
from gridloss.operators.staging import STAGE_COLUMNS, delimiter_of, newest_version, pick_versions, stage_rows
from gridloss.plans.workspace import path_exists
from gridloss.sources import rawfiles
from gridloss.sources.catalog import FeedSpec, curtailment_hours, feed_by_label, feed_specs, load_plan, raw_path, source_catalog
from gridloss.sources.manifest import append_manifest, conform, manifest_latest, read_manifest
from gridloss.sources.rawzone import write_files

MART_SCHEMA = T.StructType(
    [T.StructField(c, T.DoubleType() if c.endswith(("_mwh", "_rate")) else T.StringType()) for c in MART_COLUMNS]
)

REPORT_SCHEMA = (
    "generated string, range struct<start: string, end: string>, unit string, "
    "kpi struct<wind: double, solar: double, total: double, rate_pct: double>, "
    "monthly array<struct<month: string, wind: double, solar: double>>, "
    "subsystem array<struct<name: string, wind: double, solar: double>>, "
    "reasons array<struct<code: string, wind: double, solar: double>>, "
    "states array<struct<uf: string, name: string, total: double>>"
)

STAGING_SCHEMA = T.StructType(
    [T.StructField(c, T.LongType() if c == "file_id" else T.IntegerType() if c == "line" else T.StringType()) for c in STAGE_COLUMNS]
)

QUARANTINE_SCHEMA = (
    "file_id long, source string, period string, file_name string, missing array<string>, content binary, quarantined_at timestamp"
)

SKIPPED_SCHEMA = "file_id long, source string, period string, landed_at timestamp"

# Staged partitions always hold one marker row (line 0), so that a header-only
# version can replace a partition's rows with none; readers skip it.
MARKER_LINE = 0

STEPS = ("landing", "staging", "quarantine", "manifest", "mart", "checks", "report", "publish")


class RefreshStopped(RuntimeError):
    """Raised by a run asked to stop after a given step."""


@dataclass(frozen=True)
class Warehouse:
    root: str

    def path(self, name: str) -> str:
        return f"{self.root.rstrip('/')}/{name}"

    @property
    def staging(self) -> str:
        return self.path("staging")

    @property
    def quarantine(self) -> str:
        return self.path("quarantine")

    @property
    def manifest(self) -> str:
        return self.path("manifest")

    @property
    def skipped(self) -> str:
        return self.path("skipped")

    @property
    def published(self) -> str:
        return self.path("published")


# ---------------------------------------------------------------- table writers


def write_partitions(df: DataFrame, path: str, partition_by: list[str]) -> None:
    """Replace exactly the partitions present in ``df``; others stay untouched."""
    (
        df.write.mode("overwrite")
        .option("partitionOverwriteMode", "dynamic")
        .partitionBy(*partition_by)
        .parquet(path)
    )


def write_staging(files: DataFrame, versions: DataFrame, catalog: DataFrame, path: str) -> None:
    """Replace the staged rows of each (source, period) in ``versions`` by those of its file.

    ``versions`` (source, period, file_id) should be stored: it is read three times.  Each
    partition gets a marker row, so a header-only version empties its own.
    """
    markers = versions.select(
        *[
            (F.col(c) if c in ("source", "period", "file_id") else F.lit(MARKER_LINE) if c == "line" else F.lit(None))
            .cast(STAGING_SCHEMA[c].dataType)
            .alias(c)
            for c in STAGE_COLUMNS
        ]
    )
    write_partitions(stage_rows(files, versions, catalog).unionByName(markers), path, ["source", "period"])


def write_mart(mart: DataFrame, path: str) -> int:
    """Replace the mart at ``path`` as a whole, partitioned by month; returns the row count read back.

    A month is ordered by curtailed_mwh descending, over as many files as its size asks for.
    """
    (
        mart.repartitionByRange(F.asc_nulls_last("month"), F.desc("curtailed_mwh"))
        .sortWithinPartitions(F.asc_nulls_last("month"), F.desc("curtailed_mwh"))
        .write.mode("overwrite")
        .option("partitionOverwriteMode", "static")
        .partitionBy("month")
        .parquet(path)
    )
    return read_mart(mart.sparkSession, path).count()


def read_mart(spark: SparkSession, path: str) -> DataFrame:
    """A stored mart, columns in mart order (month is a partition column)."""
    return spark.read.schema(MART_SCHEMA).parquet(path).select(*MART_COLUMNS)


def write_report(payload: DataFrame, path: str) -> DataFrame:
    """Write the report row as one JSON document (nulls kept, text as UTF-8); read it back."""
    (
        payload.coalesce(1)
        .write.mode("overwrite")
        .option("ignoreNullFields", "false")
        .json(path)
    )
    return read_report(payload.sparkSession, path)


def read_report(spark: SparkSession, path: str) -> DataFrame:
    return spark.read.schema(REPORT_SCHEMA).json(path)


def read_staging(spark: SparkSession, path: str) -> DataFrame | None:
    """Staged rows of every source and period (markers skipped), or None if nothing is staged."""
    if not path_exists(spark, path):
        return None
    staged = spark.read.schema(STAGING_SCHEMA).parquet(path)
    return staged.filter(F.col("line") > F.lit(MARKER_LINE))


# ---------------------------------------------------------------- stored sums


def _reduced(staged: DataFrame, specs: dict[str, FeedSpec]) -> dict[str, DataFrame]:
    """Staged rows summed per ``feed`` and ``period``: the curtailment samples, and the generation."""
    wind, solar, generation = (feed_by_label(specs, label) for label in ("wind", "solar", None))
    samples = union_sources(_feed(staged, wind), _feed(staged, solar))
    sums = sample_sums(samples, curtailment_hours(specs), "cod_razaorestricao", "period")
    feed = F.when(F.col("source") == "wind", wind.source if wind else None).otherwise(solar.source if solar else None)
    tables = {"curtailment": sums.withColumn("feed", feed)}
    if generation is not None:
        monthly = generation_monthly(_feed(staged, generation), generation.interval_hours, "period")
        tables["generation"] = monthly.withColumn("feed", F.lit(generation.source))
    return tables


def update_sums(spark: SparkSession, wh: Warehouse, specs: dict[str, FeedSpec], pairs: list[tuple[str, str]]) -> None:
    """Sum up the staged rows of the given feed-months anew; the sums of all others stay.

    Each feed-month gets a marker row, so one without samples replaces its earlier sums too.
    """
    periods: dict[str, list[str]] = {}
    for source, period in pairs:
        periods.setdefault(source, []).append(period)
    chosen = F.lit(False)
    for source, some in periods.items():
        chosen = chosen | ((F.col("source") == source) & F.col("period").isin(some))
    generation = feed_by_label(specs, None)
    for name, sums in _reduced(read_staging(spark, wh.staging).where(chosen), specs).items():
        mine = [p for p in pairs if (name == "generation") == (generation is not None and p[0] == generation.source)]
        if mine:
            markers = spark.createDataFrame([(*p, True) for p in mine], "feed string, period string, marker boolean")
            write_partitions(sums.unionByName(markers, allowMissingColumns=True), wh.path(f"sums/{name}"), ["feed", "period"])


def read_sums(spark: SparkSession, wh: Warehouse, specs: dict[str, FeedSpec]) -> dict[str, DataFrame]:
    """The stored sums by table; a table that no feed has filled yet is empty."""
    found = {}
    for name, planned in _reduced(spark.createDataFrame([], STAGING_SCHEMA), specs).items():
        schema = T.StructType([*planned.schema.fields, T.StructField("marker", T.BooleanType())])
        path = wh.path(f"sums/{name}")
        stored = spark.read.schema(schema).parquet(path) if path_exists(spark, path) else spark.createDataFrame([], schema)
        found[name] = stored.where("marker is null").drop("marker")
    return found


# ---------------------------------------------------------------- the refresh run


def _feed(staged: DataFrame | None, spec: FeedSpec | None) -> DataFrame | None:
    if staged is None or spec is None:
        return None
    return staged.filter(F.col("source") == F.lit(spec.source))


def _stored(spark: SparkSession, path: str, schema: str) -> DataFrame:
    """The committed rows of a Parquet folder; none when it is missing or unfinished."""
    if not path_exists(spark, path):
        return spark.createDataFrame([], schema)
    return spark.read.schema(schema).parquet(path)


def _run_token(clock: dt.datetime, params: tuple) -> str:
    digest = hashlib.sha256(repr(params).encode()).hexdigest()[:12]
    return f"{clock.strftime('%Y%m%dT%H%M%S')}-{digest}"


def published_runs(spark: SparkSession, wh: Warehouse) -> DataFrame | None:
    if not path_exists(spark, wh.published):
        return None
    return spark.read.schema(
        "token string, mart string, report string, manifest_seq long, published_at timestamp"
    ).json(wh.published)


def latest_publication(spark: SparkSession, wh: Warehouse):
    runs = published_runs(spark, wh)
    if runs is None:
        return None
    return runs.orderBy(F.desc("manifest_seq"), F.desc("published_at"), F.desc("token")).first()


def published_mart(spark: SparkSession, wh: Warehouse) -> DataFrame | None:
    """The mart of the newest publication, or None before the first one."""
    pub = latest_publication(spark, wh)
    return read_mart(spark, pub.mart) if pub is not None else None


def published_report(spark: SparkSession, wh: Warehouse) -> DataFrame | None:
    pub = latest_publication(spark, wh)
    return read_report(spark, pub.report) if pub is not None else None


def _stop(stop_after: str | None, step: str) -> None:
    if stop_after == step:
        raise RefreshStopped(f"run stopped after step '{step}'")


def refresh(
    spark: SparkSession,
    wh: Warehouse,
    landing: DataFrame,
    specs: DataFrame,
    *,
    end: str = "2025-12",
    months: int = 12,
    sources: Iterable[str] | None = None,
    force: bool = False,
    clock: dt.datetime,
    seed_manifest: DataFrame | None = None,
    stop_after: str | None = None,
) -> DataFrame:
    """Bring the warehouse up to date with ``landing`` and return the published mart.

    ``landing`` is the table of arrived file versions; ``specs`` the feed catalog.
    Versions not seen by earlier runs are decided in arrival order (landed_at, then
    file_id), each as if it had arrived alone: new or changed ones are landed,
    staged or quarantined and recorded; unchanged ones are skipped.  The mart is then
    rebuilt from staging, checked by :func:`gridloss.operators.quality.quality_gate`
    (a failure raises and leaves the previous publication in place) and published
    with its report.  A run with nothing new and nothing unpublished changes nothing.
    ``seed_manifest`` initialises an empty warehouse manifest with earlier records.  A run
    started again with the same ``clock`` continues the one that was stopped.
    """
    if stop_after is not None and stop_after not in STEPS:
        raise ValueError(f"unknown step {stop_after!r}; steps: {', '.join(STEPS)}")
    wanted = sorted(set(sources)) if sources is not None else None
    catalog = source_catalog(specs, wanted)
    all_specs, delimiter = feed_specs(specs), delimiter_of(catalog)
    # The log keeps whole seconds.
    clock = clock.replace(microsecond=0)
    token = _run_token(clock, (end, months, wanted, force))
    # Each attempt writes its own folders; a restarted run never replaces an earlier
    # attempt's files, and the publication log names the exact folders published.
    attempt = f"{token}/{uuid.uuid4().hex}"
    runs = wh.path(f"runs/{attempt}")

    manifest = read_manifest(spark, wh.manifest)
    if seed_manifest is not None and manifest.where("file_id is not null").isEmpty():
        # Nothing landed here yet: add the earlier records that a stopped run did not.
        earlier = conform(seed_manifest).withColumn("file_id", F.lit(None).cast("long"))
        earlier = earlier.join(manifest.select("seq"), "seq", "left_anti")
        if not earlier.isEmpty():
            append_manifest(earlier, wh.manifest)
            manifest = read_manifest(spark, wh.manifest)

    plan = load_plan(spark, specs, end, months, wanted)
    latest = manifest_latest(manifest)
    own = manifest.filter(F.col("file_id").isNotNull())
    marks = own.select("source", "period", "landed_at", "file_id").unionByName(_stored(spark, wh.skipped, SKIPPED_SCHEMA))
    seen = marks.groupBy("source", "period").agg(F.max(F.struct("landed_at", "file_id")).alias("_mark"))

    versions = landing.select("file_id", "source", "period", "file_name", "landed_at").join(
        plan.select("source", "period"), ["source", "period"], "left_semi"
    )
    new = versions.join(seen, ["source", "period"], "left").filter(
        F.col("_mark").isNull() | (F.struct("landed_at", "file_id") > F.col("_mark"))
    )
    if force:
        newest = newest_version(versions.select("source", "period", "file_id", "landed_at"))
        # What this run recorded before it was stopped is not landed again.
        recorded = own.where(F.col("fetched_at") == F.lit(clock)).select("file_id")
        new = new.select("file_id").union(newest.select("file_id").join(recorded, "file_id", "left_anti")).distinct()
    candidates = pick_versions(landing, new.select("file_id"))
    # One pass over the new versions' bytes: fingerprint and header, then the contract.
    scanned = candidates.select(
        "file_id",
        "source",
        "period",
        "landed_at",
        "file_name",
        *rawfiles.fingerprint_columns(F.col("content")),
        rawfiles.header_fields(F.col("content"), delimiter).alias("header"),
    )
    contracts = F.broadcast(catalog.select("source", "required_columns"))
    missing = rawfiles.missing_columns(F.col("required_columns"), F.col("header"))
    hashed = scanned.join(contracts, "source", "left").select(
        "file_id", "source", "period", "landed_at", "file_name", "sha256", "bytes", "rows",
        missing.alias("missing"), F.coalesce(F.size(missing) == 0, F.lit(False)).alias("valid"),
    )
    decided = ingest.chain_decisions(hashed, latest, own, force)
    # Per-run decisions are written once and read back: later steps reuse them and
    # they cut the lineage back to the file contents.
    if new.isEmpty():
        decided = spark.createDataFrame([], decided.schema)
    else:
        decided.write.parquet(f"{runs}/decisions")
        decided = spark.read.schema(decided.schema).parquet(f"{runs}/decisions")
    ok = decided.filter(F.col("status") == "ok")
    todo = ok.agg(
        F.count(F.lit(1)).alias("new"),
        F.count_if("valid").alias("restage"),
        F.count_if(~F.col("valid")).alias("bad"),
    ).first()
    has_new = todo.new > 0

    if has_new:
        # Landing: the raw zone keeps, per pair, the bytes of its last landed version.
        last_ok = newest_version(ok.select("source", "period", "file_id", "landed_at"))
        landed = pick_versions(landing, last_ok.select("file_id"))
        write_files(landed.withColumn("raw_path", raw_path("source", "period")), wh.root)
        _stop(stop_after, "landing")

        # Staging: each pair with a new valid version gets that version's rows.
        restage = newest_version(ok.filter("valid").select("source", "period", "file_id", "landed_at"))
        if todo.restage > 0:
            write_staging(landing, restage, catalog, wh.staging)
            update_sums(spark, wh, all_specs, [(r.source, r.period) for r in restage.select("source", "period").collect()])
        _stop(stop_after, "staging")

        # Quarantine: every new invalid version, once.
        bad = ok.filter(~F.col("valid")).select("file_id", "missing")
        if todo.bad > 0:
            done = _stored(spark, wh.quarantine, QUARANTINE_SCHEMA).select("file_id")
            entries = pick_versions(landing, bad.join(done, "file_id", "left_anti"), "inner").select(
                "file_id", "source", "period", "file_name", "missing", "content"
            )
            entries.withColumn("quarantined_at", F.lit(clock).cast("timestamp")).write.mode("append").parquet(
                wh.quarantine
            )
        _stop(stop_after, "quarantine")

        # Provenance, only after the staging and quarantine writes above succeeded.
        records = ingest.records_from_decisions(ok, plan, manifest, clock)
        append_manifest(records, wh.manifest)
        _stop(stop_after, "manifest")

    skipped = decided.where("status = 'skipped'").select("file_id", "source", "period", "landed_at")
    if not skipped.isEmpty():
        skipped.write.mode("append").parquet(wh.skipped)

    manifest = read_manifest(spark, wh.manifest)
    top_seq = manifest.agg(F.max("seq")).first()[0] or 0
    pub = latest_publication(spark, wh)
    if pub is not None and pub.manifest_seq is not None and pub.manifest_seq >= top_seq:
        return read_mart(spark, pub.mart)

    sums = read_sums(spark, wh, all_specs)
    generation = sums.get("generation")
    if generation is not None:
        generation = generation.groupBy("id_ons", "month").agg(*add_up("generation_mwh"))
    mart = mart_of_sums(sums["curtailment"], generation)
    mart_path = wh.path(f"marts/plant_monthly/{attempt}")
    write_mart(mart, mart_path)
    stored = read_mart(spark, mart_path)
    _stop(stop_after, "mart")

    quality.quality_gate(stored)
    _stop(stop_after, "checks")

    report_path = wh.path(f"reports/{attempt}")
    write_report(reports.report_document(stored, sums["curtailment"], clock), report_path)
    _stop(stop_after, "report")

    spark.createDataFrame(
        [(token, mart_path, report_path, int(top_seq), clock)],
        "token string, mart string, report string, manifest_seq long, published_at timestamp",
    ).coalesce(1).write.mode("append").json(wh.published)
    _stop(stop_after, "publish")
    return stored
