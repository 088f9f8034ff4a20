"""The raw zone: every landed file as a file of its own, at the path the load plan gives it.

Files are written by the tasks that hold their bytes and read as text, so a file of any
size is parsed by several tasks.  Line numbers hold across them: a task knows how many
lines stand before its part of a file.
"""

from __future__ import annotations

import hashlib
import re
import uuid
from collections.abc import Iterator
from contextlib import contextmanager

import pyarrow as pa
from pyarrow import fs
from pyspark.errors import AnalysisException
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from gridloss.functions.delimited import strip_line

# Bytes read from a file at a time.
PIECE = 1 << 23
# 'raw/<source>/<period>.csv', a file or a folder of files.
_RAW_PATH = r"(raw/[^/]+/[^/]+\.csv)(?:/[^/]+)?\z"


def open_store(path: str) -> tuple[fs.FileSystem, str]:
    """The file system of ``path`` and the path in it."""
    return fs.FileSystem.from_uri(re.sub(r"\Afile:/+", "file:///", path))


def write_files(files: DataFrame, root: str) -> None:
    """Write ``content`` of every row to ``raw_path`` under ``root``, byte by byte.

    A file appears under its name only when it is whole.  A repeated task writes the same
    file again; an existing file is replaced.  Paths must be distinct.
    """

    def write(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for name, content in zip(batch.column("raw_path").to_pylist(), batch.column("content")):
                store, path = open_store(f"{root}/{name}")
                folder, _, file = path.rpartition("/")
                store.create_dir(folder)
                part = f"{folder}/.{file}.{uuid.uuid4().hex}"
                with store.open_output_stream(part, compression=None) as out:
                    if content.is_valid:
                        out.write(content.as_buffer())
                store.move(part, path)
            yield batch.select(["raw_path"])

    written = files.select("raw_path", "content").mapInArrow(write, "raw_path string")
    written.write.format("noop").mode("overwrite").save()


def _one_form(path: str) -> Column:
    """Local paths with as many slashes, wherever Spark reports them."""
    return F.regexp_replace(path, r"\Afile:/+", "file:///")


def _text(spark: SparkSession, root: str) -> DataFrame:
    return spark.read.option("lineSep", "\n").option("recursiveFileLookup", "true").text(root)


def list_files(spark: SparkSession, root: str) -> DataFrame:
    """``path``, ``raw_path``, ``source`` and ``period`` of every file under ``root``/raw, empty ones included."""
    try:
        paths = _text(spark, f"{root}/raw").inputFiles()
    except AnalysisException as error:
        if "PATH_NOT_FOUND" not in str(error):
            raise
        paths = []
    raw_path = F.regexp_extract("path", _RAW_PATH, 1)
    listed = spark.createDataFrame([(p,) for p in paths], "path string").select(_one_form("path").alias("path"))
    listed = listed.select("path", raw_path.alias("raw_path"))
    parts = F.split("raw_path", "/")
    return listed.select("*", F.get(parts, F.lit(1)).alias("source"), F.regexp_replace(F.get(parts, F.lit(2)), r"\.csv\z", "").alias("period"))


def fingerprint_files(files: DataFrame) -> DataFrame:
    """``path``, ``sha256`` (hex), ``bytes``, ``rows`` (newlines) and ``head`` (first line) of listed files.

    Files are read piece by piece, each by one task.
    """

    def fingerprint(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = []
            for name in batch.column("path").to_pylist():
                store, path = open_store(name)
                digest, size, lines, head = hashlib.sha256(), 0, 0, []
                with store.open_input_stream(path, compression=None) as file:
                    while piece := file.read(PIECE):
                        if not lines:
                            head.append(piece.partition(b"\n")[0])
                        digest.update(piece)
                        size += len(piece)
                        lines += piece.count(b"\n")
                found.append({"path": name, "sha256": digest.hexdigest(), "bytes": size, "rows": lines, "head": b"".join(head)})
            if found:
                yield pa.RecordBatch.from_pylist(found)

    return files.select("path").mapInArrow(fingerprint, "path string, sha256 string, bytes long, rows long, head binary")


@contextmanager
def fixed_splits(spark: SparkSession) -> Iterator[None]:
    """Within this block, files are always cut at the same places, also while executors come and go."""
    name = "spark.sql.files.minPartitionNum"
    before = spark.conf.get(name, None)
    spark.conf.set(name, before or str(spark.sparkContext.defaultParallelism))
    try:
        yield
    finally:
        spark.conf.set(name, before) if before else spark.conf.unset(name)


def numbered_lines(spark: SparkSession, root: str, blocks_path: str) -> DataFrame:
    """Every line of the files under ``root``/raw: ``path``, ``line`` (from 1) and ``text``.

    Lines end at a newline; a carriage return before it is dropped, invalid UTF-8 becomes
    U+FFFD.  A file's parts are counted first, and their counts stored at ``blocks_path``.
    Call this and use the result within :func:`fixed_splits`.
    """
    lines = _text(spark, f"{root}/raw").select(
        _one_form("_metadata.file_path").alias("path"), F.col("_metadata.file_block_start").alias("block"),
        F.monotonically_increasing_id().alias("at"), "value",
    )
    blocks = lines.groupBy("path", "block").agg(F.min("at").alias("first"), F.count(F.lit(1)).alias("n"))
    before = F.sum("n").over(Window.partitionBy("path").orderBy("block")) - F.col("n")
    blocks.select("path", "block", "first", before.alias("before")).write.parquet(blocks_path)
    counted = lines.join(spark.read.parquet(blocks_path), ["path", "block"], "left")
    line = F.coalesce(F.col("before") + F.col("at") - F.col("first") + 1, F.raise_error(F.lit("file parts changed while reading")).cast("long"))
    return counted.select("path", line.alias("line"), strip_line(F.make_valid_utf8("value")).alias("text"))
