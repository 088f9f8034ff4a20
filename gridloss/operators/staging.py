"""Staging decisions over landed file versions: contract, quarantine, staged versions.

Only small per-version metadata is aggregated or windowed here; file contents are
read in the scans of :mod:`gridloss.sources.rawfiles`, never shuffled.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from gridloss.sources import rawfiles
from gridloss.sources.rawfiles import STAGED_COLUMNS

STAGE_COLUMNS = ("source", "period", "file_id", "line") + STAGED_COLUMNS


def delimiter_of(catalog: DataFrame) -> str | Column:
    """The delimiter of the registered feeds, or a column that picks each row's by its ``source``."""
    delimiters = {r.source: r.delimiter for r in catalog.select("source", "delimiter").collect()}
    if len(set(delimiters.values())) == 1:
        return next(iter(delimiters.values()))
    by_source = F.lit(None).cast("string")
    for source, delimiter in delimiters.items():
        by_source = F.when(F.col("source") == source, F.lit(delimiter)).otherwise(by_source)
    return by_source


def newest_version(versions: DataFrame, keys: tuple[str, ...] = ("source", "period")) -> DataFrame:
    """Per key, the version with the greatest landed_at (ties: greater file_id)."""
    return versions.groupBy(*keys).agg(
        F.max_by("file_id", F.struct("landed_at", "file_id")).alias("file_id")
    )


# Up to so many ids (a few MB) are sent to every executor to pick files with.
MAX_SENT_IDS = 200_000


def pick_versions(files: DataFrame, ids: DataFrame, how: str = "left_semi") -> DataFrame:
    """The landed versions whose ``file_id`` is in ``ids``, which should be stored.

    The ids are counted first.  While they are few they go to the files, whose bytes then
    stay where they were read; beyond that the join shuffles both sides.
    """
    few = ids.limit(MAX_SENT_IDS + 1).count() <= MAX_SENT_IDS
    return files.join(F.broadcast(ids) if few else ids, "file_id", how)


def contract_report(files: DataFrame, catalog: DataFrame) -> DataFrame:
    """schema_contract rows for every version, plus its landed_at (metadata only)."""
    checked = rawfiles.with_contract(files, catalog, delimiter_of(catalog))
    return checked.select("file_id", "source", "period", "missing", "valid", "landed_at")


def staged_versions(contract: DataFrame) -> DataFrame:
    """Per (source, period): the newest contract-valid version; pairs with none are absent."""
    return newest_version(contract.filter("valid"))


def stage_rows(files: DataFrame, versions: DataFrame, catalog: DataFrame) -> DataFrame:
    """csv_scan rows of the chosen versions, with source and period.

    ``versions`` holds one file_id per staged pair.
    """
    chosen = pick_versions(files, versions.select("file_id"))
    rows = rawfiles.csv_scan(chosen.select("file_id", "source", "period", "content"), delimiter_of(catalog))
    return rows.select(*STAGE_COLUMNS)


def stage_write_rows(files: DataFrame, catalog: DataFrame) -> DataFrame:
    """The staged rows of every pair: its newest valid version's records."""
    return stage_rows(files, staged_versions(contract_report(files, catalog)), catalog)


def quarantine_files(files: DataFrame, catalog: DataFrame) -> DataFrame:
    """Every version that breaks its feed's contract, with its bytes unchanged."""
    checked = rawfiles.with_contract(files, catalog, delimiter_of(catalog))
    return checked.filter(~F.col("valid")).select("file_id", "source", "period", "file_name", "missing", "content")


def stage_report(files: DataFrame, catalog: DataFrame) -> DataFrame:
    """Per version: 'staged' or 'quarantined', what it misses and its parsed row count."""
    contract = rawfiles.schema_contract(files, catalog, delimiter_of(catalog))
    counts = (
        rawfiles.csv_scan(rawfiles.valid_files(files, catalog, delimiter_of(catalog)).select("file_id", "source", "content"), delimiter_of(catalog))
        .groupBy("file_id")
        .agg(F.count(F.lit(1)).cast("long").alias("n"))
    )
    return contract.join(counts, "file_id", "left").select(
        "file_id",
        "source",
        "period",
        F.when(F.col("valid"), F.lit("staged")).otherwise(F.lit("quarantined")).alias("status"),
        "missing",
        F.when(F.col("valid"), F.coalesce("n", F.lit(0)).cast("long")).alias("rows"),
    )


def stage_tally(files: DataFrame, catalog: DataFrame, staged: DataFrame) -> DataFrame:
    """Per catalog feed: versions valid, versions quarantined and rows staged (zeros kept)."""
    contract = rawfiles.schema_contract(files, catalog, delimiter_of(catalog))
    versions = contract.groupBy("source").agg(
        F.count_if("valid").cast("long").alias("staged_files"),
        F.count_if(~F.col("valid")).cast("long").alias("quarantined_files"),
    )
    rows = staged.groupBy("source").agg(F.count(F.lit(1)).cast("long").alias("staged_rows"))
    feeds = catalog.select("source")
    return (
        feeds.join(versions, "source", "left")
        .join(rows, "source", "left")
        .select(
            "source",
            *[F.coalesce(c, F.lit(0)).cast("long").alias(c) for c in ("staged_files", "quarantined_files", "staged_rows")],
        )
    )


def revision_history(files: DataFrame) -> DataFrame:
    """Per (source, period): versions, distinct contents, first/last landing, reverted.

    A pair reverted when some version equals an earlier one with a different version
    in between (A -> B -> A).  Contents are compared by SHA-256.
    """
    hashed = files.select("source", "period", "file_id", "landed_at", F.sha2("content", 256).alias("h"))
    order = Window.partitionBy("source", "period").orderBy("landed_at", "file_id")
    # A new run of equal contents starts wherever the hash changes; a revert is a
    # hash that starts more than one run.
    runs = hashed.withColumn("prev", F.lag("h").over(order)).withColumn(
        "starts", F.col("prev").isNull() | (F.col("prev") != F.col("h"))
    )
    per_hash = runs.groupBy("source", "period", "h").agg(F.count_if("starts").alias("run_starts"))
    reverted = per_hash.groupBy("source", "period").agg(F.max(F.col("run_starts") > 1).alias("reverted"))
    stats = hashed.groupBy("source", "period").agg(
        F.count(F.lit(1)).cast("long").alias("versions"),
        F.count_distinct("h").cast("long").alias("distinct_contents"),
        F.min("landed_at").alias("first_landed"),
        F.max("landed_at").alias("last_landed"),
    )
    return stats.join(reverted, ["source", "period"]).select(
        "source", "period", "versions", "distinct_contents", "first_landed", "last_landed", "reverted"
    )
