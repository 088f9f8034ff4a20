"""The provenance manifest: an append-only log with one record per landed file version.

"Latest" means last appended, i.e. greatest ``seq``; ``fetched_at`` may tie or run
against it.  Records this package appends also carry the landed version's
``file_id`` and ``landed_at``, so a later run knows which versions it has seen.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from gridloss.functions.energy import rnd

RECORD_COLUMNS = ("seq", "source", "period", "url", "sha256", "bytes", "rows", "status", "fetched_at")

MANIFEST_SCHEMA = T.StructType(
    [
        T.StructField("seq", T.LongType()),
        T.StructField("source", T.StringType()),
        T.StructField("period", T.StringType()),
        T.StructField("url", T.StringType()),
        T.StructField("sha256", T.StringType()),
        T.StructField("bytes", T.LongType()),
        T.StructField("rows", T.LongType()),
        T.StructField("status", T.StringType()),
        T.StructField("fetched_at", T.TimestampType()),
        T.StructField("file_id", T.LongType()),
        T.StructField("landed_at", T.TimestampType()),
    ]
)


def conform(log: DataFrame) -> DataFrame:
    """A manifest table in :data:`MANIFEST_SCHEMA` order, missing columns NULL."""
    present = set(log.columns)
    return log.select(
        *[
            (F.col(f.name) if f.name in present else F.lit(None)).cast(f.dataType).alias(f.name)
            for f in MANIFEST_SCHEMA.fields
        ]
    )


def read_manifest(spark: SparkSession, path: str) -> DataFrame:
    """The manifest stored as JSON lines at ``path``; empty when nothing is there yet."""
    fs_path = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(path)
    fs = fs_path.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    if not fs.exists(fs_path):
        return spark.createDataFrame([], MANIFEST_SCHEMA)
    return spark.read.schema(MANIFEST_SCHEMA).json(path)


def append_manifest(records: DataFrame, path: str) -> None:
    """Append records as JSON lines; earlier files are never rewritten.

    The records of a feed-month share a file, so a killed write leaves all of them or none.
    """
    conform(records).repartition("source", "period").write.mode("append").json(path)


def manifest_latest(log: DataFrame) -> DataFrame:
    """Per (source, period): the whole record with the greatest seq."""
    fields = [c for c in RECORD_COLUMNS if c != "seq"] + [c for c in ("file_id", "landed_at") if c in log.columns]
    latest = log.groupBy("source", "period").agg(
        F.max_by(F.struct(*fields), "seq").alias("r"), F.max("seq").alias("seq")
    )
    return latest.select(
        "source", "period", "seq", *[F.col(f"r.{c}").alias(c) for c in fields if c not in ("source", "period")]
    )


def manifest_summary(log: DataFrame) -> DataFrame:
    """Latest record per pair with rows, size in MB (1 decimal) and fetch time, by key."""
    latest = manifest_latest(log)
    return latest.select(
        "source",
        "period",
        "rows",
        rnd(F.col("bytes") / F.lit(1_000_000.0), 1).alias("mb"),
        "fetched_at",
        "sha256",
    ).orderBy("source", "period")
