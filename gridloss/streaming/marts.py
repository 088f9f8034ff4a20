"""Continuously maintained mart, reason rollup and manifest view (Structured Streaming).

Each stream is a stateful aggregation in update mode: every micro-batch emits the
groups it changed, with their new totals.  ``foreachBatch`` writes those rows to a
folder named after the batch id, replacing it if the batch is replayed, so a restart
from the checkpoint neither loses nor double-counts anything.  The current result is
the newest row per key.  Each call folds the batches since the last one into a new snapshot
of these rows, so that earlier batches are not read again.

Late samples have no bound (a file can be revised months later), so no watermark is
set and state is kept for every group; state grows with plants x months, not with
samples.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from gridloss.functions.energy import month_bucket
from gridloss.operators.feeds import HALF_HOUR, flagged_intervals, has_plant_id, union_sources
from gridloss.operators.marts import (
    ATTRIBUTES,
    ENERGIES,
    KEY,
    ONE_HOUR,
    add_up,
    attach_generation,
    finish_mart,
    generation_monthly,
    sample_energies,
    total,
)
from gridloss.operators.reports import _gwh
from gridloss.plans.workspace import path_exists
from gridloss.sources.manifest import MANIFEST_SCHEMA, RECORD_COLUMNS
from gridloss.sources.tables import CURTAILMENT_COLUMNS, string_schema

FEED_SCHEMA = string_schema(CURTAILMENT_COLUMNS)


# Every batch opens all state, so files are taken together up to this size.
BATCH_BYTES = 1 << 30


def _read_files(spark: SparkSession, schema: StructType, path: str, files_per_batch: int | None) -> DataFrame:
    """Files that arrive in ``path``: in batches of so many files, or by default of :data:`BATCH_BYTES`."""
    limit = ("maxBytesPerTrigger", BATCH_BYTES) if files_per_batch is None else ("maxFilesPerTrigger", files_per_batch)
    return spark.readStream.schema(schema).option(*limit).parquet(path)


def _read_feed(spark: SparkSession, path: str | None, files_per_batch: int | None) -> DataFrame | None:
    return None if path is None else _read_files(spark, FEED_SCHEMA, path, files_per_batch)


def _run(updates: DataFrame, out: str, checkpoint: str) -> None:
    def write_batch(batch: DataFrame, epoch: int) -> None:
        batch.withColumn("epoch", F.lit(epoch).cast("long")).write.mode("overwrite").parquet(f"{out}/epoch={epoch}")

    query = (
        updates.writeStream.outputMode("update")
        .option("checkpointLocation", checkpoint)
        .foreachBatch(write_batch)
        .trigger(availableNow=True)
        .start()
    )
    query.awaitTermination()
    if query.exception() is not None:
        raise query.exception()


def _numbered(spark: SparkSession, folder: str, prefix: str) -> dict[int, str]:
    """Whole tables ``<prefix><number>`` in ``folder``, by number; those of a killed write are left out."""
    path = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(folder)
    store = path.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    names = [status.getPath().getName() for status in store.listStatus(path)] if store.exists(path) else []
    found = {int(name.removeprefix(prefix)): f"{folder}/{name}" for name in names if name.startswith(prefix)}
    return {number: table for number, table in found.items() if path_exists(spark, f"{table}/_SUCCESS")}


def _newest(spark: SparkSession, work: str, keys: list[str]) -> DataFrame:
    """The newest row per key, from the last snapshot and the batches after it.

    Stored as the next snapshot, named after its last batch.
    """
    snapshots = _numbered(spark, f"{work}/snapshots", "upto=")
    last = max(snapshots, default=-1)
    batches = {number: table for number, table in _numbered(spark, f"{work}/updates", "epoch=").items() if number > last}
    if batches:
        rows = spark.read.parquet(*([snapshots[last]] if snapshots else []), *batches.values())
        value_cols = [c for c in rows.columns if c not in keys and c != "epoch"]
        newest = rows.groupBy(*keys).agg(F.max_by(F.struct(*value_cols, "epoch"), "epoch").alias("v"))
        last = max(batches)
        snapshots[last] = f"{work}/snapshots/upto={last}"
        newest.select(*keys, "v.*").write.mode("overwrite").parquet(snapshots[last])
    return spark.read.parquet(snapshots[last]).drop("epoch")


def stream_plant_monthly(
    spark: SparkSession,
    wind_path: str | None,
    solar_path: str | None,
    generation: DataFrame | None,
    work: str,
    files_per_batch: int | None = None,
    hours: float = HALF_HOUR,
    generation_hours: float = ONE_HOUR,
) -> DataFrame:
    """Process every curtailment file that has arrived and return the current mart.

    ``wind_path`` / ``solar_path`` are folders that receive Parquet files of staged
    samples (append-only); ``generation`` is the static hourly feed; ``work`` holds
    the checkpoint, the per-batch updates and the snapshots.  Calling it again after more files
    arrive continues from the checkpoint.
    """
    samples = union_sources(_read_feed(spark, wind_path, files_per_batch), _read_feed(spark, solar_path, files_per_batch))
    month = month_bucket("din_instante").alias("month")
    keyed = sample_energies(samples.filter(has_plant_id()), hours, "id_ons", "source", month, *[raw for raw, _, _ in ATTRIBUTES])
    totals = keyed.groupBy(*KEY).agg(
        *add_up(*ENERGIES),
        *[pick(raw).alias(name) for raw, name, pick in ATTRIBUTES],
    )
    _run(totals, f"{work}/updates", f"{work}/checkpoint")
    groups = _newest(spark, work, list(KEY))
    gen = generation_monthly(generation, generation_hours) if generation is not None else None
    return finish_mart(attach_generation(groups, gen))


def stream_reason_breakdown(
    spark: SparkSession,
    wind_path: str | None,
    solar_path: str | None,
    work: str,
    files_per_batch: int | None = None,
    hours: float = HALF_HOUR,
) -> DataFrame:
    """Process every arrived curtailment file; return wind and solar GWh per reason code."""
    samples = union_sources(_read_feed(spark, wind_path, files_per_batch), _read_feed(spark, solar_path, files_per_batch))
    flagged = sample_energies(flagged_intervals(samples), hours, "source", F.col("cod_razaorestricao").alias("code"))
    totals = flagged.groupBy("code").agg(*[
        F.sum(F.when(F.col("source") == source, F.col(energy))).alias(energy.replace("curtailed", source))
        for source in ("wind", "solar") for energy in ("curtailed_mwh", "curtailed_mwh_large")
    ])
    _run(totals, f"{work}/updates", f"{work}/checkpoint")
    newest = _newest(spark, work, ["code"])
    wind, solar = (F.coalesce(total(f"{source}_mwh"), F.lit(0.0)) for source in ("wind", "solar"))
    return (
        newest.select("code", _gwh(wind).alias("wind"), _gwh(solar).alias("solar"), (wind + solar).alias("_total"))
        .orderBy(F.desc("_total"), F.asc("code"))
        .drop("_total")
    )


def stream_manifest_latest(spark: SparkSession, manifest_path: str, work: str, files_per_batch: int | None = None) -> DataFrame:
    """Process every arrived manifest file; return the greatest-seq record per feed-month."""
    records = _read_files(spark, MANIFEST_SCHEMA, manifest_path, files_per_batch)
    fields = [c for c in RECORD_COLUMNS if c not in ("source", "period")]
    latest = records.groupBy("source", "period").agg(F.max_by(F.struct(*fields), "seq").alias("r"))
    flat = latest.select("source", "period", *[F.col(f"r.{c}").alias(c) for c in fields])
    _run(flat, f"{work}/updates", f"{work}/checkpoint")
    newest = _newest(spark, work, ["source", "period"])
    return newest.select("source", "period", *fields)
