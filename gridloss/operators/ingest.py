"""Ingest decisions: which planned files are new or changed, unchanged, or unpublished.

The landing table holds every version that arrived; the landing file of a planned
(source, period) is its newest version.  A file is 'skipped' when the manifest's
latest record for the pair has the same SHA-256 (and, inside a warehouse, the pair
has been landed there before); 'absent' when no version exists; otherwise 'ok'.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from gridloss.operators.staging import newest_version
from gridloss.sources.manifest import RECORD_COLUMNS, manifest_latest
from gridloss.sources.rawfiles import file_fingerprint

DECISION_COLUMNS = ("source", "period", "status", "file_id", "sha256")


def landing_files(plan: DataFrame, files: DataFrame) -> DataFrame:
    """Per planned pair: its newest landed version (file_id NULL when none)."""
    newest = newest_version(files.select("source", "period", "file_id", "landed_at"))
    return plan.join(newest, ["source", "period"], "left")


def _decide(has_file: Column, same_hash: Column, force: bool) -> Column:
    status = F.when(~has_file, F.lit("absent"))
    if not force:
        status = status.when(same_hash, F.lit("skipped"))
    return status.otherwise(F.lit("ok"))


def change_detection(
    plan: DataFrame,
    files: DataFrame,
    manifest: DataFrame,
    force: bool = False,
    landed: DataFrame | None = None,
) -> DataFrame:
    """One row per planned (source, period): status, landing file_id and its SHA-256.

    ``landed`` optionally lists (source, period) pairs already landed in the warehouse;
    without it every pair of the manifest counts as landed.
    """
    landing = landing_files(plan, files)
    # Only the landing versions are hashed; their ids are one per planned pair.
    chosen = files.join(F.broadcast(landing.select("file_id").dropna()), "file_id", "left_semi")
    hashes = file_fingerprint(chosen).select("file_id", "sha256")
    latest = manifest_latest(manifest).select("source", "period", F.col("sha256").alias("_last"))
    decided = landing.join(hashes, "file_id", "left").join(latest, ["source", "period"], "left")
    same = F.coalesce(F.col("sha256") == F.col("_last"), F.lit(False))
    if landed is not None:
        decided = decided.join(landed.select("source", "period", F.lit(True).alias("_landed")).distinct(), ["source", "period"], "left")
        same = same & F.coalesce(F.col("_landed"), F.lit(False))
    return decided.select(
        "source", "period", _decide(F.col("file_id").isNotNull(), same, force).alias("status"), "file_id", "sha256"
    )


def ingest_tally(decisions: DataFrame, sources: DataFrame) -> DataFrame:
    """Per requested source: counts of ok, skipped and absent (zeros included)."""
    counts = decisions.groupBy("source").agg(
        *[F.count_if(F.col("status") == s).cast("long").alias(s) for s in ("ok", "skipped", "absent")]
    )
    return sources.select("source").distinct().join(counts, "source", "left").select(
        "source", *[F.coalesce(s, F.lit(0)).cast("long").alias(s) for s in ("ok", "skipped", "absent")]
    )


def with_sequence(records: DataFrame, manifest: DataFrame, order: list[str]) -> DataFrame:
    """Give records ``seq`` values above every seq in ``manifest``, increasing in ``order``.

    The ids are taken right after a global sort, where ``monotonically_increasing_id``
    grows with the sort order; the numbering stays distributed (values are distinct
    but not consecutive).  The batch is then offset past the manifest's greatest seq.
    """
    ranked = records.orderBy(*order).withColumn("_rank", F.monotonically_increasing_id())
    top = manifest.select(F.coalesce(F.max("seq"), F.lit(0))).scalar()
    return ranked.withColumn("seq", top + F.lit(1) + F.col("_rank")).drop("_rank")


def manifest_records(
    decisions: DataFrame,
    plan: DataFrame,
    files: DataFrame,
    manifest: DataFrame,
    clock: dt.datetime,
) -> DataFrame:
    """One provenance record per 'ok' decision, stamped with the run clock."""
    ok = decisions.filter(F.col("status") == "ok").select("source", "period", "file_id")
    chosen = files.join(F.broadcast(ok.select("file_id")), "file_id", "left_semi")
    prints = file_fingerprint(chosen).join(files.select("file_id", "landed_at"), "file_id")
    records = (
        ok.join(plan.select("source", "period", "url"), ["source", "period"])
        .join(prints, "file_id")
        .select(
            "source",
            "period",
            "url",
            "sha256",
            "bytes",
            "rows",
            F.lit("ok").alias("status"),
            F.lit(clock).cast("timestamp").alias("fetched_at"),
            "file_id",
            "landed_at",
        )
    )
    return with_sequence(records, manifest, ["landed_at", "file_id"]).select(*RECORD_COLUMNS, "file_id", "landed_at")


def records_from_decisions(ok: DataFrame, plan: DataFrame, manifest: DataFrame, clock: dt.datetime) -> DataFrame:
    """Provenance records for decided versions that already carry their fingerprint.

    ``ok`` holds (source, period, file_id, landed_at, sha256, bytes, rows) of the
    versions landed by this run; the bytes are not read again.
    """
    records = ok.join(plan.select("source", "period", "url"), ["source", "period"]).select(
        "source",
        "period",
        "url",
        "sha256",
        "bytes",
        "rows",
        F.lit("ok").alias("status"),
        F.lit(clock).cast("timestamp").alias("fetched_at"),
        "file_id",
        "landed_at",
    )
    return with_sequence(records, manifest, ["landed_at", "file_id"]).select(*RECORD_COLUMNS, "file_id", "landed_at")


def chain_decisions(
    candidates: DataFrame, latest: DataFrame, own: DataFrame, force: bool = False
) -> DataFrame:
    """Decide every new version of each pair in arrival order, as if each arrived alone.

    ``candidates``: (source, period, file_id, landed_at, sha256, ...) of versions not
    yet seen; ``latest``: the manifest's latest (source, period, sha256); ``own``: pairs
    this warehouse has landed.  A version is 'ok' when forced, when its pair was never
    landed here and it is the pair's first new version, or when its hash differs from
    the version before it (the manifest's latest hash for the first); else 'skipped'.
    """
    order = Window.partitionBy("source", "period").orderBy("landed_at", "file_id")
    last = latest.select("source", "period", F.col("sha256").alias("_last"))
    mine = own.select("source", "period", F.lit(True).alias("_own")).distinct()
    chained = (
        candidates.join(last, ["source", "period"], "left")
        .join(mine, ["source", "period"], "left")
        .withColumn("_prev", F.coalesce(F.lag("sha256").over(order), F.col("_last")))
        .withColumn("_first", F.row_number().over(order) == 1)
    )
    landed_before = F.coalesce(F.col("_own"), F.lit(False)) | ~F.col("_first")
    same = F.coalesce(F.col("_prev") == F.col("sha256"), F.lit(False)) & landed_before
    status = F.lit("ok") if force else F.when(same, F.lit("skipped")).otherwise(F.lit("ok"))
    # Any further candidate columns (sizes, contract results) pass through unchanged.
    return chained.select(*candidates.columns, status.alias("status"))
