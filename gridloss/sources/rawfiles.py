"""Landed file versions: fingerprints, header lines, column contracts and record parsing.

A file version is one row of a landing table ``(file_id, source, period, file_name,
landed_at, content BINARY)``.  Everything here is column expressions over that row
and an ``explode`` of its lines, so files are processed in parallel across tasks and
no file content ever reaches the driver.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from gridloss.functions.delimited import drop_bom, split_fields, strip_line
from gridloss.sources.tables import CURTAILMENT_REQUIRED

# Columns a staged record carries: the twelve curtailment columns (generation files
# fill the ones they have).
STAGED_COLUMNS = CURTAILMENT_REQUIRED


def _text(content: Column) -> Column:
    """Bytes as text, invalid UTF-8 sequences replaced by U+FFFD."""
    return F.make_valid_utf8(content.cast("string"))


def fingerprint_columns(content: Column) -> list[Column]:
    """sha256 (hex), bytes and rows (newline count) of a content column."""
    raw = content.cast("string")
    newlines = F.octet_length(raw) - F.octet_length(F.replace(raw, F.lit("\n"), F.lit("")))
    return [
        F.sha2(content, 256).alias("sha256"),
        F.octet_length(content).cast("long").alias("bytes"),
        newlines.cast("long").alias("rows"),
    ]


def file_fingerprint(files: DataFrame) -> DataFrame:
    """Per version: SHA-256 (hex), byte count and newline (0x0A) count."""
    return files.select("file_id", *fingerprint_columns(F.col("content")))


def header_line(content: Column) -> Column:
    """First line of the content (bytes before the first newline), CR and BOM removed."""
    first = F.substring_index(content.cast("string"), "\n", 1)
    return drop_bom(strip_line(F.make_valid_utf8(first)))


def header_fields(content: Column, delimiter: str | Column = ";") -> Column:
    """The header's fields in order, spaces kept; an empty file has none."""
    return F.when(F.octet_length(content) == 0, F.array().cast("array<string>")).otherwise(
        split_fields(header_line(content), delimiter)
    )


def stem(file_name: Column) -> Column:
    return F.regexp_replace(file_name, r"\.csv\z", "")


def header_scan(files: DataFrame, delimiter: str | Column = ";") -> DataFrame:
    """Per version: its file stem and header names."""
    return files.select("file_id", stem(F.col("file_name")).alias("stem"), header_fields(F.col("content"), delimiter).alias("header"))


def trimmed(names: Column) -> Column:
    return F.transform(names, lambda n: F.trim(n))


def missing_columns(required: Column, header: Column) -> Column:
    """Required names equal to no trimmed header name, in contract order (exact case)."""
    names = trimmed(header)
    return F.filter(required, lambda r: ~F.array_contains(names, r))


def with_contract(files: DataFrame, catalog: DataFrame, delimiter: str | Column = ";") -> DataFrame:
    """Each version with ``missing``, the required columns its header lacks, and ``valid``.

    ``catalog`` is the feed catalog (a handful of rows, broadcast), so file bytes stay in
    the task that read them.  A version of an unknown feed misses everything: ``missing``
    is NULL and ``valid`` false.
    """
    contracts = F.broadcast(catalog.select("source", "required_columns"))
    missing = missing_columns(F.col("required_columns"), header_fields(F.col("content"), delimiter))
    checked = files.join(contracts, "source", "left").select(*files.columns, missing.alias("missing"))
    return checked.withColumn("valid", F.coalesce(F.size("missing") == 0, F.lit(False)))


def valid_files(files: DataFrame, catalog: DataFrame, delimiter: str | Column = ";") -> DataFrame:
    """The versions that keep their feed's contract, as they are."""
    return with_contract(files, catalog, delimiter).filter("valid").select(*files.columns)


def schema_contract(files: DataFrame, catalog: DataFrame, delimiter: str | Column = ";") -> DataFrame:
    """Per version: the required columns of its feed missing from its header."""
    return with_contract(files, catalog, delimiter).select("file_id", "source", "period", "missing", "valid")


def column_positions(header: Column, columns: tuple[str, ...] = STAGED_COLUMNS) -> list[Column]:
    """Where each column stands in the header: one ``_pos_<column>`` from 1, or 0 where it is absent."""
    names = trimmed(header)
    return [F.array_position(names, F.lit(c)).cast("int").alias(f"_pos_{c}") for c in columns]


def file_lines(files: DataFrame, delimiter: str | Column = ";") -> DataFrame:
    """Every line after the header of each version, with the header's shape.

    Columns: the version's identifying columns, ``line`` (1-based line number),
    ``text`` (CR removed), ``n_header`` (header field count) and one ``_pos_<col>``
    per staged column (its 1-based header position, 0 when absent).  Lines are
    exploded from the content inside the task that read it.
    """
    keep = [c for c in files.columns if c != "content"]
    text = _text(F.col("content"))
    header = header_fields(F.col("content"), delimiter)
    per_file = files.select(
        *keep,
        F.size(header).alias("n_header"),
        *column_positions(header),
        F.split(text, "\n").alias("_lines"),
    )
    positions = [f"_pos_{c}" for c in STAGED_COLUMNS]
    exploded = per_file.select(*keep, "n_header", *positions, F.posexplode("_lines").alias("_pos", "_text"))
    return exploded.filter(F.col("_pos") >= 1).select(
        *keep,
        (F.col("_pos") + 1).cast("int").alias("line"),
        strip_line(F.col("_text")).alias("text"),
        "n_header",
        *positions,
    )


def parse_records(
    lines: DataFrame, delimiter: str | Column = ";", columns: tuple[str, ...] = STAGED_COLUMNS
) -> DataFrame:
    """Non-empty lines -> records bound to header names; wrong field counts dropped.

    Adds ``fields_ok``: whether the record has exactly the header's field count.
    Each of ``columns`` takes the field at its header position ('' -> NULL), NULL if the record has none there.
    """
    keep = [c for c in lines.columns if c not in ("text", "n_header") and not c.startswith("_pos_")]
    records = lines.filter(F.col("text") != "").withColumn("_fields", split_fields(F.col("text"), delimiter))
    values = []
    for c in columns:
        value = F.get("_fields", F.col(f"_pos_{c}") - 1)
        values.append(F.nullif(value, F.lit("")).alias(c))
    return records.select(*keep, (F.size("_fields") == F.col("n_header")).alias("fields_ok"), *values)


def csv_scan(files: DataFrame, delimiter: str | Column = ";") -> DataFrame:
    """Records of the given (contract-valid) versions as string rows bound by name.

    One row per kept record: the version's columns (content dropped), ``line`` and the
    twelve staged columns, NULL where the file lacks one.
    """
    parsed = parse_records(file_lines(files, delimiter), delimiter)
    return parsed.filter("fields_ok").drop("fields_ok")


def dropped_records(files: DataFrame, delimiter: str | Column = ";") -> DataFrame:
    """Per version: records read (non-empty lines after the header), kept and dropped."""
    ids = files.select("file_id", "source", "period")
    parsed = parse_records(file_lines(files.select("file_id", "source", "content"), delimiter), delimiter)
    counts = parsed.groupBy("file_id").agg(
        F.count(F.lit(1)).alias("records"), F.count_if("fields_ok").alias("kept")
    )
    return (
        ids.join(counts, "file_id", "left")
        .select(
            "file_id",
            "source",
            "period",
            F.coalesce("records", F.lit(0)).cast("long").alias("records"),
            F.coalesce("kept", F.lit(0)).cast("long").alias("kept"),
        )
        .withColumn("dropped", F.col("records") - F.col("kept"))
    )


def header_drift(files: DataFrame, catalog: DataFrame, delimiter: str | Column = ";") -> DataFrame:
    """Per (source, trimmed column name): versions carrying it and whether it is required."""
    names = files.select(
        "file_id", "source", F.explode(F.array_distinct(trimmed(header_fields(F.col("content"), delimiter)))).alias("name")
    )
    counted = names.groupBy("source", "name").agg(F.count(F.lit(1)).cast("long").alias("files"))
    contracts = F.broadcast(catalog.select("source", "required_columns"))
    return counted.join(contracts, "source", "left").select(
        "source", "name", "files", F.coalesce(F.array_contains("required_columns", F.col("name")), F.lit(False)).alias("required")
    )
