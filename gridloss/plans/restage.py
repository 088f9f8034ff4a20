"""Staging from the files of the raw zone alone.

Each file is checked against its feed's contract and read with its feed's delimiter, both
taken from the feed catalog: a feed is added by a catalog entry.  Files of any size are
parsed by several tasks (see :mod:`gridloss.sources.rawzone`).
"""

from __future__ import annotations

from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from gridloss.functions.delimited import split_fields, strip_line, drop_bom
from gridloss.functions.energy import TIMESTAMP_FORMAT, TIMESTAMP_SHAPE
from gridloss.operators.staging import delimiter_of
from gridloss.sources.rawfiles import STAGED_COLUMNS, column_positions, missing_columns, parse_records
from gridloss.sources.rawzone import fingerprint_files, fixed_splits, list_files, numbered_lines


class Restaged(NamedTuple):
    """``files``: one row per file; ``rows``: staged records; ``rejected``: lines set aside, with their text."""

    files: DataFrame
    rows: DataFrame
    rejected: DataFrame


def stage_raw_zone(
    spark: SparkSession, root: str, catalog: DataFrame, columns: tuple[str, ...] = STAGED_COLUMNS, by_month: bool = False
) -> Restaged:
    """Stage all files under ``root``/raw anew and return what was written.

    ``root``/staging holds the records by kind, source and period.  A period is the file's own, or
    with ``by_month`` the month of each record's timestamp, which then has to be valid.  A
    file that lacks required columns is quarantined: it stages nothing and stops no other.
    Lines with a wrong number of fields or an invalid timestamp are of the kind "rejected".
    Run it on a folder that holds no earlier staging.
    """
    delimiter = delimiter_of(catalog)
    listed = list_files(spark, root)
    header = F.when(F.col("bytes") > 0, split_fields(drop_bom(strip_line(F.make_valid_utf8(F.col("head").cast("string")))), delimiter))
    checked = (
        listed.join(fingerprint_files(listed), "path")
        .join(F.broadcast(catalog.select("source", "required_columns")), "source", "left")
        .withColumn("header", F.coalesce(header, F.array().cast("array<string>")))
        .withColumn("missing", missing_columns(F.col("required_columns"), F.col("header")))
        .select(
            "path", "raw_path", "source", "period", "sha256", "bytes", "missing", F.coalesce(F.size("missing") == 0, F.lit(False)).alias("valid"),
            F.size("header").alias("n_header"), *column_positions(F.col("header"), columns),
        )
    )
    checked.write.parquet(f"{root}/checked")
    files = spark.read.schema(checked.schema).parquet(f"{root}/checked")

    with fixed_splits(spark):
        lines = numbered_lines(spark, root, f"{root}/blocks").where("line > 1")
        shapes = files.where("valid").select("path", "source", "period", "n_header", *[f"_pos_{c}" for c in columns])
        records = parse_records(lines.join(shapes, "path").withColumn("record", F.col("text")), delimiter, columns)
        good = F.col("fields_ok")
        if by_month:
            time = F.col("din_instante")
            good = good & F.coalesce(
                time.rlike(TIMESTAMP_SHAPE) & F.try_to_timestamp(time, F.lit(TIMESTAMP_FORMAT)).isNotNull(), F.lit(False)
            )
            records = records.withColumn("period", F.when(good, F.substring("din_instante", 1, 7)))
        # Both kinds are written in one pass, since parsing costs most.
        kind = F.when(good, "staged").otherwise("rejected").alias("kind")
        aside = [F.when(~good, F.col(c)).alias(name) for c, name in (("path", "path"), ("record", "text"))]
        parsed = records.select("line", *columns, *aside, kind, "source", "period")
        parsed.write.partitionBy("kind", "source", "period").parquet(f"{root}/staging")
    stored = spark.read.schema(parsed.schema).parquet(f"{root}/staging")
    return Restaged(
        files,
        stored.where("kind = 'staged'").select("source", "period", "line", *columns),
        stored.where("kind = 'rejected'").select("source", "path", "line", "text"),
    )


def restage_report(staged: Restaged) -> DataFrame:
    """Per raw-zone file: its fingerprint, whether it was staged, what it misses and its staged rows."""
    rows = staged.rows.groupBy("source", "period").agg(F.count(F.lit(1)).alias("n"))
    return staged.files.join(rows, ["source", "period"], "left").select(
        "source", "period", "raw_path", "sha256", "bytes", F.when(F.col("valid"), "staged").otherwise("quarantined").alias("status"),
        "missing", F.when(F.col("valid"), F.coalesce("n", F.lit(0))).cast("long").alias("rows"),
    )
